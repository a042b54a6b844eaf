"""Keyed flight state: ordered upserts of schedule records, expressed as
order-insensitive aggregates so that Spark can split, combine and replay them.

A schedule record upserts the state row of its key (flight_icao,
flight_number, status), null matching null. Every field present in the
record's raw JSON object overwrites the stored value, even with null; absent
fields keep theirs. For active keys the departure weather of the key's first
record is frozen at insert.

Arrival order is ``seq = (poll_id, pos)``. Instead of replaying writes in that
order, every field keeps the arrival position it was last written at
(``<field>__at``) and the key keeps the position of its first record
(``first_at``). Folding is then ``max_by`` / ``min_by`` per key: associative,
commutative and idempotent, so records can be split into batches, merged in
any order or replayed without changing the state, and a key holding a large
share of all records is pre-aggregated on the map side of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostat.functions.weather import weather_from_body
from aerostat.schemas import STATE_FIELDS, STATE_KEY, WEATHER_FIELDS

SEQ = "_seq"
FIRST_AT = "first_at"
LAST_AT = "last_at"
FIRST_DEP = "first_dep_icao"


def at_col(field: str) -> str:
    return f"{field}__at"


def has_col(field: str) -> str:
    return f"has_{field}"


def seq_of(poll_id: str = "poll_id", pos: str = "pos") -> Column:
    """Arrival position of a record."""
    return F.struct(F.col(poll_id).alias("poll_id"), F.col(pos).alias("pos"))


def with_presence(records: DataFrame, fields: list[str] = STATE_FIELDS, raw: str = "raw") -> DataFrame:
    """Add ``has_<field>``: whether the record's raw JSON object has that key,
    even with a null value. A typed column alone cannot tell an absent key
    from a null one."""
    # Parse the key list once per record; every flag reads it.
    keyed = records.select("*", F.json_object_keys(F.col(raw)).alias("_keys"))
    return keyed.select(
        *records.columns,
        *[F.coalesce(F.array_contains("_keys", F.lit(f)), F.lit(False)).alias(has_col(f)) for f in fields],
    )


def records_as_state(records: DataFrame, key: list[str] = STATE_KEY) -> DataFrame:
    """Turn schedule records (typed columns plus ``raw``) into one-record
    states: each present field is stamped with the record's arrival position.
    ``key`` may name any columns of the records that aren't state fields."""
    r = with_presence(records)
    s = seq_of()
    return r.select(
        *key,
        *[c for f in STATE_FIELDS for c in (F.col(f), F.when(F.col(has_col(f)), s).alias(at_col(f)))],
        s.alias(FIRST_AT),
        s.alias(LAST_AT),
        F.col("dep_icao").alias(FIRST_DEP),
    )


def combine_states(states: DataFrame, key: list[str] = STATE_KEY) -> DataFrame:
    """Fold partial states (or one-record states) into one row per key.

    Each field takes the value written last in arrival order; ``first_at``
    and ``first_dep_icao`` come from the key's first record, ``last_at`` is the
    arrival position of its latest record. Weather columns,
    when present, are those of the earliest partial state (they were resolved
    for its first record and never change afterwards).
    """
    aggs = []
    for f in STATE_FIELDS:
        aggs.append(F.max_by(F.col(f), F.col(at_col(f))).alias(f))
        aggs.append(F.max(at_col(f)).alias(at_col(f)))
    aggs.append(F.min(FIRST_AT).alias(FIRST_AT))
    aggs.append(F.max(LAST_AT).alias(LAST_AT))
    aggs.append(F.min_by(F.col(FIRST_DEP), F.col(FIRST_AT)).alias(FIRST_DEP))
    if all(w in states.columns for w in WEATHER_FIELDS):
        weather = F.min_by(F.struct(*WEATHER_FIELDS), F.col(FIRST_AT))
        aggs.append(weather.alias("_weather"))
    out = states.groupBy(*key).agg(*aggs)
    if "_weather" in out.columns:
        out = out.select("*", *[F.col("_weather")[w].alias(w) for w in WEATHER_FIELDS]).drop("_weather")
    return out


def fold_records(records: DataFrame, key: list[str] = STATE_KEY) -> DataFrame:
    """Partial flight state of a set of schedule records, without weather."""
    return combine_states(records_as_state(records, key), key)


def report_weather(metar: DataFrame) -> DataFrame:
    """The weather read from every report: (poll_id, station, flight_rules, wind_speed)."""
    rules, wind = weather_from_body("body")
    return metar.select("poll_id", "station", rules.alias("flight_rules"), wind.alias("wind_speed"))


def station_weather(metar: DataFrame) -> DataFrame:
    """One row per (poll_id, station): the weather read from its report.
    Copies of a report are identical, so ``distinct`` keeps one. It sees the
    small typed rows, not the report bodies."""
    return report_weather(metar).distinct()


def attach_first_weather(state: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather of each active key's first record, looked up by that record's
    poll and departure airport; null for other statuses, a null airport or a
    missing report.

    The lookup joins per key, not per record, so its cost follows the number
    of keys. The weather side grows with polls, so the join is left to the
    planner (sort-merge, or broadcast when adaptive execution measures it small).
    """
    w = weather.select(
        F.col("poll_id").alias("_w_poll"),
        F.col("station").alias("_w_station"),
        F.col("flight_rules").alias("_w_rules"),
        F.col("wind_speed").alias("_w_wind"),
    )
    active = F.col("status") == F.lit("active")
    cond = (
        active
        & (F.col(FIRST_AT)["poll_id"] == F.col("_w_poll"))
        & (F.col(FIRST_DEP) == F.col("_w_station"))
    )
    base = state.drop(*[c for c in WEATHER_FIELDS if c in state.columns])
    joined = base.join(w, cond, "left")
    return joined.select(
        *base.columns,
        F.col("_w_rules").alias("flight_rules"),
        F.col("_w_wind").cast("bigint").alias("wind_speed"),
    )


def build_state(records: DataFrame, metar: DataFrame | None) -> DataFrame:
    """Full internal state (with arrival stamps) of all records, with weather
    frozen at each active key's first record. Without reports, weather is null."""
    folded = fold_records(records)
    if metar is None:
        return folded.select("*", F.lit(None).cast("string").alias("flight_rules"),
                             F.lit(None).cast("bigint").alias("wind_speed"))
    return attach_first_weather(folded, station_weather(metar))


def public_state(state: DataFrame) -> DataFrame:
    """The stored flight state columns, without arrival stamps."""
    return state.select(*STATE_KEY, *STATE_FIELDS, *WEATHER_FIELDS)


def merge_into_state(old_state: DataFrame, batch_records: DataFrame, metar: DataFrame | None) -> DataFrame:
    """Merge a batch of schedule records into a stored internal state.

    The batch is folded on its own, its new keys get the weather of their
    first record, and the two partial states are combined. Because combining
    is order-insensitive and idempotent, merging batches in any order, or the
    same batch twice, gives the state of one pass over all records. Weather of
    a key already in the old state comes from its earlier first record and
    does not change.
    """
    batch = build_state(batch_records, metar)
    cols = old_state.columns
    return combine_states(old_state.unionByName(batch.select(*cols)))


def landed_state(records: DataFrame) -> DataFrame:
    """State rows with status exactly 'landed'. The status filter is on the key,
    so it is applied to records before folding (and pushed into the scan)."""
    return fold_records(records.where(F.col("status") == F.lit("landed")))


def active_state(records: DataFrame, metar: DataFrame) -> DataFrame:
    """State rows with status exactly 'active', weather frozen at first insert."""
    return build_state(records.where(F.col("status") == F.lit("active")), metar)


def state_with_status(records: DataFrame, metar: DataFrame | None, status: str) -> DataFrame:
    """State rows whose status equals ``status`` exactly."""
    sel = records.where(F.col("status") == F.lit(status))
    return build_state(sel, metar) if status == "active" else fold_records(sel)


# ---------------------------------------------------------------------------
# Record-by-record views of the upsert: prior values at each record's arrival.
# ---------------------------------------------------------------------------

BLOCK_ROWS = 4096
# A prefix scan summarises ranges of 2**RANGE_BITS poll ids.
RANGE_BITS = 10


def _written(f: str) -> Column:
    """The value a record writes to field ``f`` (wrapped, so a written null
    differs from no write), or null when the record leaves it alone."""
    return F.when(F.col(has_col(f)), F.struct(F.col(f).alias("v")))


def _carry_over(summary: DataFrame, part: list[str], order: str, fields: list[str],
                src: str, dst: str) -> DataFrame:
    """For every summary row, the last non-null ``<src>seq`` / ``<src><field>``
    of the earlier rows of its ``part`` group in ``order``, as ``<dst>...``."""
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(
        "*",
        F.last(f"{src}seq", ignorenulls=True).over(w).alias(f"{dst}seq"),
        *[F.last(f"{src}{f}", ignorenulls=True).over(w).alias(f"{dst}{f}") for f in fields],
    )


def prior_writes(records: DataFrame, fields: list[str] = STATE_FIELDS, block_rows: int = BLOCK_ROWS,
                 initial: DataFrame | None = None) -> DataFrame:
    """For every distinct schedule record, what the state held for its key just
    before the record was applied.

    Adds ``prior_seq`` (the latest earlier record of the key, null when the key
    did not exist yet) and, per field, ``prior_<field>``: a struct holding the
    last value written to that field before this record, null when the field
    was never written.

    This is a prefix scan per key. A key can hold a large share of all records,
    so no window partition holds a key's whole history. Records are scanned in
    blocks of one poll and at most ``block_rows`` consecutive positions; the
    last write of every earlier block is carried in from per-block summaries,
    themselves scanned per (key, range of poll ids), with the ranges of a
    key scanned last. Each level's window holds a bounded number of rows: a
    block's records, a range's blocks, a key's ranges. Redelivered copies are identical and adjacent in arrival
    order, so they are dropped after the scan instead of in a separate
    de-duplicating shuffle.

    ``initial`` is a stored state (with arrival stamps) holding everything that
    arrived before ``records``; its values are what each key's first record
    here sees as prior.
    """
    block = F.struct(F.col("poll_id").alias("poll_id"),
                     F.floor(F.col("pos") / F.lit(block_rows)).alias("b"))
    r = with_presence(records, fields).select(
        "*",
        F.struct(*[F.col(k) for k in STATE_KEY]).alias("_k"),
        block.alias("_block"),
        seq_of().alias(SEQ),
    )

    in_block = Window.partitionBy("_k", "_block").orderBy("pos")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    scanned = r.select(
        "*",
        (F.lag(SEQ, 1).over(in_block) == F.col(SEQ)).alias("_copy"),
        F.last(SEQ, ignorenulls=True).over(before).alias("_in_seq"),
        *[F.last(_written(f), ignorenulls=True).over(before).alias(f"_in_{f}") for f in fields],
    )
    # Last write of each block, combined map-side before the shuffle (a hot
    # key's block shrinks to one row per map task).
    blocks = r.groupBy("_k", "_block").agg(
        F.shiftright(F.min("poll_id"), RANGE_BITS).alias("_range"),
        F.max(SEQ).alias("_b_seq"),
        *[F.max_by(F.struct(F.col(f).alias("v")), F.when(F.col(has_col(f)), F.col(SEQ))).alias(f"_b_{f}")
          for f in fields],
    )
    in_range = _carry_over(blocks, ["_k", "_range"], "_block", fields, "_b_", "_d_")
    ranges = blocks.groupBy("_k", "_range").agg(
        F.max("_b_seq").alias("_l_seq"),
        *[F.max_by(F.col(f"_b_{f}"), F.when(F.col(f"_b_{f}").isNotNull(), F.col("_block"))).alias(f"_l_{f}")
          for f in fields],
    )
    by_range = _carry_over(ranges, ["_k"], "_range", fields, "_l_", "_y_").select(
        "_k", "_range", "_y_seq", *[f"_y_{f}" for f in fields])
    carry = in_range.join(by_range, ["_k", "_range"], "left").select(
        "_k",
        "_block",
        F.coalesce("_d_seq", "_y_seq").alias("_carry_seq"),
        *[F.coalesce(f"_d_{f}", f"_y_{f}").alias(f"_carry_{f}") for f in fields],
    )
    firsts = scanned.where(~F.coalesce(F.col("_copy"), F.lit(False)))
    joined = firsts.join(carry, ["_k", "_block"], "left")
    start_seq, start = [], {f: [] for f in fields}
    if initial is not None:
        init = initial.select(
            F.struct(*[F.col(k) for k in STATE_KEY]).alias("_k"),
            F.col(LAST_AT).alias("_init_seq"),
            *[F.when(F.col(at_col(f)).isNotNull(), F.struct(F.col(f).alias("v"))).alias(f"_init_{f}")
              for f in fields],
        )
        joined = joined.join(init, "_k", "left")
        start_seq = [F.col("_init_seq")]
        start = {f: [F.col(f"_init_{f}")] for f in fields}
    return joined.select(
        *[c for c in records.columns],
        *[has_col(f) for f in fields],
        "_k",
        F.coalesce(F.col("_in_seq"), F.col("_carry_seq"), *start_seq).alias("prior_seq"),
        *[F.coalesce(F.col(f"_in_{f}"), F.col(f"_carry_{f}"), *start[f]).alias(f"prior_{f}") for f in fields],
    )


def match_state(records: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per distinct record: whether its key already existed when it arrived,
    and the latest earlier record of that key."""
    p = prior_writes(records, fields=[], block_rows=block_rows)
    return p.select(
        "poll_id",
        "pos",
        F.col("prior_seq").isNotNull().alias("existed"),
        F.col("prior_seq")["poll_id"].alias("prior_poll_id"),
        F.col("prior_seq")["pos"].alias("prior_pos"),
    )


def upsert_flags(records: DataFrame, initial: DataFrame | None = None,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per distinct record: ``inserted`` (its key was new), ``matched`` and
    ``modified`` (matched, and at least one present field changed value,
    a first write of a field counting as a change). With ``initial``, the
    records continue that stored state (they all arrived after it)."""
    p = prior_writes(records, initial=initial, block_rows=block_rows)
    changed = [
        F.col(has_col(f)) & (F.col(f"prior_{f}").isNull() | ~F.col(f"prior_{f}")["v"].eqNullSafe(F.col(f)))
        for f in STATE_FIELDS
    ]
    any_change = changed[0]
    for c in changed[1:]:
        any_change = any_change | c
    inserted = F.col("prior_seq").isNull()
    return p.select(
        "poll_id",
        "pos",
        "_k",
        inserted.alias("inserted"),
        (~inserted).alias("matched"),
        ((~inserted) & any_change).alias("modified"),
    )


def upsert_poll_metrics(records: DataFrame) -> DataFrame:
    """Per schedule poll: keys upserted (inserted), matched and modified."""
    return poll_counts(upsert_flags(records))


def poll_counts(flags: DataFrame) -> DataFrame:
    """Per poll: records that inserted, matched and modified a key."""
    return flags.groupBy("poll_id").agg(
        F.count_if("inserted").alias("upserted"),
        F.count_if("matched").alias("matched"),
        F.count_if("modified").alias("modified"),
    )


def insert_only_weather(records: DataFrame, metar: DataFrame) -> DataFrame:
    """Per (flight_icao, flight_number) of active records: the first active
    record and the weather looked up for it, frozen even when null."""
    active = records.where(F.col("status") == F.lit("active"))
    s = seq_of()
    first = active.groupBy("flight_icao", "flight_number").agg(
        F.min(s).alias("_first"), F.min_by(F.col("dep_icao"), s).alias("_dep")
    )
    w = station_weather(metar)
    joined = first.join(
        w,
        (F.col("_first")["poll_id"] == w["poll_id"]) & (F.col("_dep") == w["station"]),
        "left",
    )
    return joined.select(
        "flight_icao",
        "flight_number",
        F.col("_first")["poll_id"].alias("first_poll_id"),
        F.col("_first")["pos"].alias("first_pos"),
        w["flight_rules"],
        w["wind_speed"],
    )


def state_changes(records: DataFrame, a: int, b: int) -> DataFrame:
    """Keys of the state after polls < ``b`` that are new, or differ in any
    stored field, compared with the state after polls < ``a`` (weather ignored).

    Only keys written by polls in [a, b) can differ, so the later state is
    built incrementally from the earlier one for those keys alone.
    """
    before = fold_records(records.where(F.col("poll_id") < F.lit(a)))
    delta = records_as_state(
        records.where((F.col("poll_id") >= F.lit(a)) & (F.col("poll_id") < F.lit(b)))
    )
    delta_state = combine_states(delta)
    k = F.struct(*[F.col(c) for c in STATE_KEY])
    touched = delta_state.select(k.alias("_k"))
    before_k = before.select("*", k.alias("_k"))
    before_touched = before_k.join(touched, "_k", "left_semi").drop("_k")
    after = combine_states(before_touched.unionByName(delta_state.select(*before_touched.columns)))
    old = before_touched.select(k.alias("_k"), *[F.col(f).alias(f"_old_{f}") for f in STATE_FIELDS], F.lit(True).alias("_had"))
    cmp = after.select("*", k.alias("_k")).join(old, "_k", "left")
    differs = F.lit(False)
    for f in STATE_FIELDS:
        differs = differs | ~F.col(f).eqNullSafe(F.col(f"_old_{f}"))
    change = F.when(F.col("_had").isNull(), F.lit("inserted")).when(differs, F.lit("updated"))
    return cmp.select(*STATE_KEY, change.alias("change")).where(F.col("change").isNotNull())
