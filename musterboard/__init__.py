"""musterboard: Spark jobs for a multi-tenant workout sign-up calendar.

Venues publish weekly rules that expand into dated slots; members claim a slot
to lead it, clear it, or edit it. Every click is archived as a raw JSON payload.
The library turns those tables (and the click archive, batch or streaming) into
boards, digests, weekly grids, validated tables and audit reports, for every
member, venue and region in one job.

Layout:
  functions/  column expressions shared by all jobs (times, weekdays, names, labels)
  sources/    table schemas and readers, CSV week snapshots, versioned writes
  operators/  DataFrame -> DataFrame building blocks
  plans/      one job per report or table change, taking (spark, data_dir)
  streaming/  Structured Streaming forms of the click jobs
"""

DEFAULT_AS_OF = "2026-03-04"
