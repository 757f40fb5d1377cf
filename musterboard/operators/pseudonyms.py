"""Replace members' ids and names by pseudonyms that only the holder of a key can make.

A pseudonym is a keyed hash (HMAC-SHA-256), computed in the JVM: equal values get
equal pseudonyms in every table and every run with the same key. Ids and names
are hashed apart, so the text of an id and the same text as a name don't show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterboard.operators.decode import COMMAND_OF_ACTION, PAYLOAD_SCHEMA, form_field

BLOCK = 64  # bytes in a block of SHA-256
LEAST_KEY = 16

# Form fields that the decoder reads: command, block, action and path of the value. The leader list is apart, as it holds an id.
FORM_FIELDS = [
    ("edit", "edit_event_datepicker", "edit_event_datepicker", "selected_date"),
    ("edit", "edit_event_timepicker", "edit_event_timepicker", "selected_time"),
    ("edit", "edit_event_special_select", "edit_event_special_select", "selected_option.text.text"),
    ("add_rule", "ao_display_name_select", "ao_display_name_select_action", "selected_option.value"),
    ("add_rule", "event_day_of_week_select", "event_day_of_week_select_action", "selected_option.value"),
    ("add_rule", "add_event_datepicker", "add_event_datepicker", "selected_date"),
    ("add_rule", "event_time_select", "event_time_select", "selected_time"),
    ("add_venue", "ao_channel_id", "ao_channel_id", "selected_channel"),
    ("add_venue", "ao_display_name", "ao_display_name", "value"),
    ("add_venue", "ao_location_subtitle", "ao_location_subtitle", "value"),
]


class Pseudonyms:
    """Column expressions that hide ids and names under ``key``; nulls stay null."""

    def __init__(self, key: bytes):
        if not LEAST_KEY <= len(key) <= BLOCK:
            raise ValueError(f"a key has {LEAST_KEY} to {BLOCK} bytes")
        padded = key.ljust(BLOCK, b"\0")
        self._inner, self._outer = (bytearray(b ^ pad for b in padded) for pad in (0x36, 0x5C))

    def _hash(self, kind: str, value: Column) -> Column:
        inner = F.sha2(F.concat(F.lit(self._inner), F.concat(F.lit(kind), value).cast("binary")), 256)
        return F.upper(F.sha2(F.concat(F.lit(self._outer), F.unhex(inner)), 256))

    def member_id(self, value) -> Column:
        return F.concat(F.lit("U-"), self._hash("id:", F.col(value) if isinstance(value, str) else value))

    def name(self, column: str) -> Column:
        """As ``member_id``, but an empty name stays empty."""
        return F.when(F.col(column) == "", "").otherwise(F.concat(F.lit("Member "), self._hash("name:", F.col(column))))


def _nested(path: list[str], value: Column) -> Column:
    """``value`` under the field names of ``path``."""
    for name in reversed(path):
        value = F.struct(value.alias(name))
    return value


def hide_in_payloads(clicks: DataFrame, hidden: Pseudonyms) -> DataFrame:
    """``clicks`` with payloads of only the fields that the decoder reads, where it reads them, and member ids replaced.

    NULL if a payload can't be read or names no action. Of an edit view's text
    only the line with the slot stays; the leader's name stands below it. Each
    payload is parsed once, in a projection of its own.
    """
    parsed = clicks.withColumn("__click", F.from_json("payload", PAYLOAD_SCHEMA))
    of_action = F.create_map(*[F.lit(x) for pair in COMMAND_OF_ACTION.items() for x in pair])
    parsed = parsed.withColumn("__command", F.try_element_at(of_action, F.get("__click.actions", 0)["action_id"]))
    p, command = F.col("__click"), F.col("__command")
    action, values, blocks = F.get(p["actions"], 0), p["view"]["state"]["values"], p["view"]["blocks"]
    text = lambda i: F.get(blocks, i)["text"]["text"]
    shown = [F.when(command == "edit", F.concat(F.lit("\n"), F.get(F.split(text(0), "\n"), 1))), F.when(command == "claim", text(1))]

    forms = []
    for of, block, name, path in FORM_FIELDS:
        value = form_field(values, block, name)
        for part in path.split("."):
            value = value[part]
        forms.append(F.when((command == of) & value.isNotNull(), _nested([name, *path.split(".")], value)).alias(block))
    leader = F.get(form_field(values, "edit_event_q_select")["selected_users"], 0)
    forms.append(F.when((command == "edit") & leader.isNotNull(), _nested(["edit_event_q_select", "selected_users"], F.array(hidden.member_id(leader)))).alias("edit_event_q_select"))

    kept = F.struct(
        _nested(["id"], hidden.member_id(p["user"]["id"])).alias("user"),
        F.array(F.struct(action["action_id"].alias("action_id"), F.when(command.isin("claim", "clear", "edit"), action["value"]).alias("value"))).alias("actions"),
        F.struct(F.array(*[_nested(["text", "text"], t) for t in shown]).alias("blocks"), _nested(["values"], F.struct(*forms)).alias("state")).alias("view"))
    return parsed.withColumn("payload", F.when(action["action_id"].isNotNull(), F.to_json(kept))).select(clicks.columns)


def hide_members(tables: dict[str, DataFrame], hidden: Pseudonyms) -> dict[str, DataFrame]:
    """Tables of the calendar, by name, with the ids and names of members replaced; rows and columns stay."""
    ids, names = ("user_id", "q_pax_id"), ("q_pax_name", "display_name", "real_name")

    def replaced(df: DataFrame) -> DataFrame:
        new = {c: hidden.member_id(c) for c in ids} | {c: hidden.name(c) for c in names}
        df = hide_in_payloads(df, hidden) if "payload" in df.columns else df
        return df.select(*[new[c].alias(c) if c in new else c for c in df.columns])

    return {name: replaced(df) for name, df in tables.items()}
