"""Click archive: repeated deliveries, payload decoding into typed commands, quarantine.

A payload is parsed once with ``from_json`` against a schema holding only
the fields any command needs; everything else in the (often large) view is
skipped by the parser. Decoding runs before the per-click de-duplication so
that the shuffle carries small typed columns instead of raw payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from musterboard.functions.times import is_hhmm, norm_time

S = T.StringType()

_FORM_FIELD = T.StructType([
    T.StructField("selected_date", S), T.StructField("selected_time", S),
    T.StructField("selected_users", T.ArrayType(S)), T.StructField("selected_channel", S),
    T.StructField("value", S),
    T.StructField("selected_option", T.StructType([
        T.StructField("value", S), T.StructField("text", T.StructType([T.StructField("text", S)]))])),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("user", T.StructType([T.StructField("id", S)])),
    T.StructField("actions", T.ArrayType(T.StructType([
        T.StructField("action_id", S), T.StructField("value", S)]))),
    T.StructField("view", T.StructType([
        T.StructField("blocks", T.ArrayType(T.StructType([
            T.StructField("text", T.StructType([T.StructField("text", S)]))]))),
        T.StructField("state", T.StructType([
            T.StructField("values", T.MapType(S, T.MapType(S, _FORM_FIELD)))])),
    ])),
])

# Button and form action ids that carry a command, and the command each one means.
COMMAND_OF_ACTION = {
    "submit_add_ao_button": "add_venue",
    "submit_add_event_button": "add_rule",
    "date_select_button": "claim",
    "clear_slot_button": "clear",
    "submit_edit_event_button": "edit",
}

COMMAND_COLUMNS = ["seq", "region_schema", "actor_id", "action_ts", "received_at", "command", "venue_id",
                   "venue_name", "event_date", "event_time", "new_date", "new_time", "new_q_pax_id",
                   "new_special", "weekday", "start_date", "location"]
DECODED_COLUMNS = COMMAND_COLUMNS + ["reason"]

_DATETIME = r"^(\d{4}-\d{2}-\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def _date(text: Column) -> Column:
    """yyyy-MM-dd text to a date; NULL when absent or not a real date."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def _hhmm(text: Column) -> Column:
    """'HH:mm', 'HHmm' or 'Hmm' text to HHmm; NULL when not a valid time of day."""
    t = norm_time(text)
    return F.when(is_hhmm(t), t)


def form_field(values: Column, block: str, action: str | None = None) -> Column:
    return F.try_element_at(F.try_element_at(values, F.lit(block)), F.lit(action or block))


def decode_rows(interactions: DataFrame, venue_fields: bool = False) -> DataFrame:
    """Decode every archive row (repeats included) into command fields and a reason.

    Clicks with a reason have no fields; with ``venue_fields``, add-venue
    clicks that lack some keep the others.

    Work is staged (parse, then pick raw fields, then type them) so that each
    projection stays small enough for whole-stage code generation.
    """
    base = ["seq", "user_id", "region_schema", "action_ts", "received_at", "payload"]
    parsed = interactions.select(*base, F.from_json(F.col("payload"), PAYLOAD_SCHEMA).alias("p"))
    values = F.col("p.view.state.values")
    mapping = F.create_map(*[F.lit(x) for kv in COMMAND_OF_ACTION.items() for x in kv])
    action = F.get(F.col("p.actions"), 0)
    raw = parsed.select(
        *base, F.col("p.user.id").alias("actor_id"),
        action.getField("action_id").alias("_aid"),
        F.try_element_at(mapping, action.getField("action_id")).alias("_cmd"),
        action.getField("value").alias("_value"),
        F.get(F.col("p.view.blocks"), 0).getField("text").getField("text").alias("_b0"),
        F.get(F.col("p.view.blocks"), 1).getField("text").getField("text").alias("_b1"),
        form_field(values, "edit_event_datepicker").getField("selected_date").alias("_e_date"),
        form_field(values, "edit_event_timepicker").getField("selected_time").alias("_e_time"),
        F.get(form_field(values, "edit_event_q_select").getField("selected_users"), 0).alias("_e_leader"),
        form_field(values, "edit_event_special_select").getField("selected_option").getField("text")
        .getField("text").alias("_e_special"),
        form_field(values, "ao_display_name_select", "ao_display_name_select_action").getField("selected_option")
        .getField("value").alias("_r_name"),
        form_field(values, "event_day_of_week_select", "event_day_of_week_select_action").getField("selected_option")
        .getField("value").alias("_r_day"),
        form_field(values, "add_event_datepicker").getField("selected_date").alias("_r_start"),
        form_field(values, "event_time_select").getField("selected_time").alias("_r_time"),
        form_field(values, "ao_channel_id").getField("selected_channel").alias("_v_id"),
        form_field(values, "ao_display_name").getField("value").alias("_v_name"),
        form_field(values, "ao_location_subtitle").getField("value").alias("_v_loc"),
    )
    cmd, value = F.col("_cmd"), F.col("_value")
    # claim: 'yyyy-MM-dd HH:mm:ss' in the button value, '*venue*' in the second block;
    # clear: 'yyyy-MM-dd HH:mm:ss|venue name', the name being everything after the first '|';
    # edit: old 'date @ HHmm @ venue name' on the second line of the first block.
    bar = F.instr(value, "|")
    when_dt = F.when(cmd == "claim", value).when((cmd == "clear") & (bar > 0), F.substring_index(value, "|", 1))
    old_line = F.get(F.split(F.col("_b0"), "\n"), 1)
    old_re = r"^(.*?) @ (.*?) @ (.*)$"
    split = raw.select(
        "*",
        when_dt.alias("_dt"),
        F.when(cmd == "claim", F.regexp_extract(F.col("_b1"), r"(?s)^\*?(.*?)\*?$", 1))
        .when((cmd == "clear") & (bar > 0), F.expr("substr(_value, instr(_value, '|') + 1)")).alias("_name"),
        F.when((cmd == "edit") & old_line.rlike(old_re), old_line).alias("_old"),
    )
    split = split.withColumn("_name", F.when((cmd != "claim") | F.col("_b1").isNotNull(), F.col("_name")))
    dt_ok = F.coalesce(F.col("_dt").rlike(_DATETIME), F.lit(False)) & (
        F.regexp_extract(F.col("_dt"), _DATETIME, 4).cast("int") < 60)
    # All dates, and all times, are typed by one function over an array. Written out for each field, the generated
    # code would be a single method too long for the JVM to compile, and so run several times slower.
    old = [F.regexp_extract(F.col("_old"), old_re, i) for i in (1, 2, 3)]
    dt_time = F.concat(F.regexp_extract(F.col("_dt"), _DATETIME, 2), F.regexp_extract(F.col("_dt"), _DATETIME, 3))
    dates = F.array(F.when(dt_ok, F.regexp_extract(F.col("_dt"), _DATETIME, 1)), old[0], F.col("_e_date"), F.col("_r_start"))
    times = F.array(F.when(dt_ok, dt_time), old[1], F.col("_e_time"), F.col("_r_time"))
    arrays = split.select("*", F.transform(dates, _date).alias("_dates"), F.transform(times, _hhmm).alias("_times"), old[2].alias("_o_name"))
    typed = arrays.select("*", *[F.get(f"_{kind}s", F.lit(i)).alias(f"{name}_{kind}") for kind in ("date", "time")
                                 for i, name in enumerate(("_dt", "_o", "_n", "_rs"))])
    c = F.col
    is_ = {name: (cmd == name) for name in ("claim", "clear", "edit", "add_rule", "add_venue")}
    old_null = c("_old").isNull()
    missing = (F.when(is_["claim"] | is_["clear"], c("_dt_date").isNull() | c("_dt_time").isNull()
                      | c("_name").isNull())
               .when(is_["edit"], value.isNull() | old_null | c("_o_date").isNull() | c("_o_time").isNull()
                     | c("_n_date").isNull() | c("_n_time").isNull())
               .when(is_["add_rule"], c("_r_name").isNull() | c("_r_day").isNull() | c("_rs_date").isNull()
                     | c("_rs_time").isNull())
               .when(is_["add_venue"], c("_v_id").isNull() | c("_v_name").isNull() | c("_v_loc").isNull())
               .otherwise(F.lit(False)))
    reason = (F.when(c("_aid").isNull(), F.lit("malformed"))
              .when(cmd.isNull(), F.lit("not_a_command"))
              .when(missing, F.lit("bad_field")))
    with_reason = typed.withColumn("reason", reason)
    ok = c("reason").isNull()
    if venue_fields:
        ok = ok | (cmd == "add_venue")

    def pick(*pairs):
        expr = None
        for name, val in pairs:
            expr = F.when(is_[name], val) if expr is None else expr.when(is_[name], val)
        return F.when(ok, expr)

    return with_reason.select(
        *base, "actor_id",
        F.when(c("_aid").isNotNull(), cmd).alias("command"),
        pick(("edit", value), ("add_venue", c("_v_id"))).alias("venue_id"),
        pick(("claim", c("_name")), ("clear", c("_name")), ("edit", c("_o_name")), ("add_rule", c("_r_name")),
             ("add_venue", c("_v_name"))).alias("venue_name"),
        pick(("claim", c("_dt_date")), ("clear", c("_dt_date")), ("edit", c("_o_date"))).alias("event_date"),
        pick(("claim", c("_dt_time")), ("clear", c("_dt_time")), ("edit", c("_o_time")),
             ("add_rule", c("_rs_time"))).alias("event_time"),
        pick(("edit", c("_n_date"))).alias("new_date"),
        pick(("edit", c("_n_time"))).alias("new_time"),
        pick(("edit", c("_e_leader"))).alias("new_q_pax_id"),
        pick(("edit", F.nullif(c("_e_special"), F.lit("None")))).alias("new_special"),
        pick(("add_rule", c("_r_day"))).alias("weekday"),
        pick(("add_rule", c("_rs_date"))).alias("start_date"),
        pick(("add_venue", c("_v_loc"))).alias("location"),
        "reason")


def decode_interactions(interactions: DataFrame, keep_payload: bool = False, venue_fields: bool = False) -> DataFrame:
    """One decoded row per distinct seq; received_at is the earliest delivery. ``venue_fields`` as in ``decode_rows``.

    With ``keep_payload`` the raw payload of malformed and bad_field clicks is
    kept (for quarantine); decoded clicks never carry their payload.
    """
    rows = decode_rows(interactions, venue_fields)
    carried = [c for c in DECODED_COLUMNS if c not in ("seq", "received_at")] + ["user_id"]
    if keep_payload:
        rows = rows.withColumn("payload", F.when(F.col("reason").isin("malformed", "bad_field"), F.col("payload")))
        carried.append("payload")
    agg = rows.groupBy("seq").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct(*carried), "received_at").alias("r"))
    cols = [F.col("seq"), F.col("received_at")] + [F.col(f"r.{c}").alias(c) for c in carried]
    out = agg.select(*cols)
    order = DECODED_COLUMNS + ["user_id"] + (["payload"] if keep_payload else [])
    return out.select(*order)


def split_ingest(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(commands, quarantine): decoded commands, and malformed or bad_field clicks with payload."""
    commands = decoded.where(F.col("reason").isNull()).select(*COMMAND_COLUMNS)
    quarantine = decoded.where(F.col("reason").isin("malformed", "bad_field")).select(
        "seq", "region_schema", "user_id", "action_ts", "received_at", "payload", "reason")
    return commands, quarantine


def dedupe_interactions(interactions: DataFrame) -> DataFrame:
    """One row per seq with its delivery statistics (repeats and exact copies counted)."""
    return (interactions.groupBy("seq")
            .agg(F.min_by(F.struct("user_id", "region_schema", "action_ts", "payload"), "received_at").alias("r"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.count(F.lit(1)).alias("deliveries"))
            .select("seq", "r.user_id", "r.region_schema", "r.action_ts", "r.payload", "first_received_at",
                    "last_received_at", "deliveries"))
