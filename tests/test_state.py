"""Keyed upserts: the aggregate folding must equal applying records one by
one in arrival order, however records are split, reordered or replayed."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerostat.operators import state
from aerostat.schemas import STATE_FIELDS, STATE_KEY
from tests.flightrows import ABSENT, metar_df, schedule_df, schedule_row, weather_body


def _two_polls(spark):
    # Two made-up polls: null keys, a later null, an absent field, a second status.
    recs = [
        (1, 0, "AFR1", "1", "active", 5, "LFPG"),
        (1, 1, "AFR2", "2", "active", 7, "LFPO"),
        (1, 2, None, "3", "scheduled", 1, "LFPG"),
        (1, 3, None, "3", "scheduled", 2, "LFPG"),
        (2, 0, "AFR1", "1", "active", None, "LFPG"),
        (2, 1, "AFR2", "2", "active", ABSENT, "LFPO"),
        (2, 2, "AFR1", "1", "landed", 9, "LFPG"),
        (2, 3, "AFR4", "4", None, 0, "LFPG"),
    ]
    rows = [schedule_row(p, i, {"airline_icao": "AFR", "flight_icao": fi, "flight_number": fn, "status": s,
                                "dep_icao": dep, "dep_delayed": d}) for p, i, fi, fn, s, d, dep in recs]
    obs = schedule_df(spark, rows + rows[:2])  # two redelivered copies
    metar = metar_df(spark, [(1, "LFPG", weather_body("IFR", 12)), (2, "LFPG", weather_body("VFR", 3)),
                             (2, "LFPO", weather_body("VFR", 3)), (2, "LFPO", weather_body("VFR", 3))])
    return obs, metar


def _state_rows(df):
    return sorted(
        (tuple(r[c] for c in ["flight_icao", "flight_number", "status", "dep_delayed", "flight_rules", "wind_speed"])
         for r in df.collect()),
        key=str,
    )


def test_upsert_state(spark):
    obs, metar = _two_polls(spark)
    got = _state_rows(state.public_state(state.build_state(obs, metar)))
    assert got == sorted([
        ("AFR1", "1", "active", None, "IFR", 12),
        ("AFR1", "1", "landed", 9, None, None),
        ("AFR2", "2", "active", 7, None, None),
        ("AFR4", "4", None, 0, None, None),
        (None, "3", "scheduled", 2, None, None),
    ], key=str)


def test_upsert_metrics_and_matches(spark):
    obs, _ = _two_polls(spark)
    got = {r.poll_id: (r.upserted, r.matched, r.modified) for r in state.upsert_poll_metrics(obs).collect()}
    assert got == {1: (3, 1, 1), 2: (2, 2, 1)}
    m = {(r.poll_id, r.pos): (r.existed, r.prior_poll_id, r.prior_pos) for r in state.match_state(obs).collect()}
    assert m[(1, 3)] == (True, 1, 2) and m[(2, 2)] == (False, None, None) and m[(2, 0)] == (True, 1, 0)


def test_merge_in_any_order(spark):
    obs, metar = _two_polls(spark)
    whole = _state_rows(state.public_state(state.build_state(obs, metar)))
    p1, p2 = obs.where("poll_id = 1"), obs.where("poll_id = 2")
    for first, second in [(p1, p2), (p2, p1)]:
        merged = state.merge_into_state(state.build_state(first, metar), second, metar)
        assert _state_rows(state.public_state(merged)) == whole
    twice = state.merge_into_state(state.build_state(obs, metar), p2, metar)
    assert _state_rows(state.public_state(twice)) == whole


# -- row-by-row model --------------------------------------------------------

def _apply_one_by_one(records):
    """records: list of (poll_id, pos, key, fields-present dict)."""
    stored, metrics = {}, {}
    for poll, pos, key, fields in sorted(records, key=lambda r: (r[0], r[1])):
        counts = metrics.setdefault(poll, [0, 0, 0])
        if key not in stored:
            stored[key] = dict(fields)
            counts[0] += 1
        else:
            counts[1] += 1
            doc = stored[key]
            changed = any(f not in doc or doc[f] != v for f, v in fields.items())
            doc.update(fields)
            counts[2] += int(changed)
    return stored, {p: tuple(v) for p, v in metrics.items()}


record_strategy = st.lists(
    st.tuples(
        st.integers(0, 60),                         # poll (hours, so several fetch days)
        st.sampled_from([None, "AF1", "AF2"]),      # flight_icao
        st.sampled_from([None, "1", "2"]),          # flight_number
        st.sampled_from([None, "active", "landed"]),
        st.one_of(st.just(ABSENT), st.none(), st.integers(-5, 5)),  # dep_delayed
        st.one_of(st.just(ABSENT), st.sampled_from(["X", "Y"])),    # dep_icao
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(record_strategy)
def test_fold_and_metrics_equal_row_by_row(spark, recs):
    rows, model_in, seen = [], [], {}
    for poll, fi, fn, s, d, dep in recs:
        pos = seen.setdefault(poll, 0)
        seen[poll] += 1
        fields = {"flight_icao": fi, "flight_number": fn, "status": s, "dep_delayed": d, "dep_icao": dep}
        rows.append(schedule_row(poll, pos, fields, hours_per_poll=7))
        stored = {k: v for k, v in {"dep_delayed": d, "dep_icao": dep}.items() if v is not ABSENT}
        model_in.append((poll, pos, (fi, fn, s), stored))
    obs = schedule_df(spark, rows + rows[: len(rows) // 3])
    want_state, want_metrics = _apply_one_by_one(model_in)
    folded = state.fold_records(obs).collect()
    got_state = {(r.flight_icao, r.flight_number, r.status): {"dep_delayed": r.dep_delayed, "dep_icao": r.dep_icao}
                 for r in folded}
    assert set(got_state) == set(want_state)
    for k, doc in want_state.items():
        for f in ("dep_delayed", "dep_icao"):
            assert got_state[k][f] == doc.get(f), (k, f)
    got_metrics = {r.poll_id: (r.upserted, r.matched, r.modified) for r in state.upsert_poll_metrics(obs).collect()}
    assert got_metrics == want_metrics
    # Blocks of one or two records: every prior value crosses block summaries.
    for block_rows in (1, 2):
        flags = state.upsert_flags(obs, block_rows=block_rows)
        got = {r.poll_id: (r.upserted, r.matched, r.modified) for r in state.poll_counts(flags).collect()}
        assert got == want_metrics, block_rows


def test_prefix_scan_is_independent_of_block_size(spark, tables_root):
    obs = spark.read.parquet(f"{tables_root}/odd/schedule_obs.parquet")
    cols = ["poll_id", "pos", "existed", "prior_poll_id", "prior_pos"]
    want = sorted(map(tuple, state.match_state(obs).select(*cols).collect()), key=str)
    for block_rows in (1, 3):
        got = sorted(map(tuple, state.match_state(obs, block_rows=block_rows).select(*cols).collect()), key=str)
        assert got == want, block_rows


def test_batches_in_any_order_equal_one_pass(spark, tables_root):
    obs = spark.read.parquet(f"{tables_root}/sf0.001/schedule_obs.parquet")
    metar = spark.read.parquet(f"{tables_root}/sf0.001/metar_reports.parquet")
    cols = STATE_KEY + STATE_FIELDS + ["flight_rules", "wind_speed"]
    whole = sorted(map(tuple, state.public_state(state.build_state(obs, metar)).select(*cols).collect()), key=str)
    polls = sorted(r[0] for r in obs.select("poll_id").distinct().collect())
    rnd = random.Random(3)
    cuts = sorted(rnd.sample(polls, 3))
    bounds = [polls[0]] + cuts + [polls[-1] + 1]
    parts = [obs.where((F.col("poll_id") >= lo) & (F.col("poll_id") < hi)) for lo, hi in zip(bounds, bounds[1:])]
    rnd.shuffle(parts)
    acc = state.build_state(parts[0], metar)
    for p in parts[1:] + parts[:1]:  # the first batch is replayed at the end
        acc = state.merge_into_state(acc, p, metar)
    got = sorted(map(tuple, state.public_state(acc).select(*cols).collect()), key=str)
    assert got == whole
