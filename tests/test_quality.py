import pytest

from feedmart.jobs import quality as quality_jobs
from feedmart.jobs.star import star_tables
from feedmart.plans import history, quality, snapshots
from tests.oracle import assert_matches_sql, duck, rows_of

CASES = [
    (quality_jobs.audit_foreign_keys, quality.AUDIT_FOREIGN_KEYS_SQL),
    (quality_jobs.audit_primary_keys, quality.AUDIT_PRIMARY_KEYS_SQL),
    (quality_jobs.audit_columns, quality.AUDIT_COLUMNS_SQL),
    (quality_jobs.snapshot_freshness, snapshots.SNAPSHOT_FRESHNESS_SQL),
    (quality_jobs.missing_snapshot_days, snapshots.MISSING_SNAPSHOT_DAYS_SQL),
    (quality_jobs.content_dim_history, history.CONTENT_DIM_HISTORY_SQL),
    (quality_jobs.community_activity_sessions, history.COMMUNITY_ACTIVITY_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dedupe_raw_snapshots_writes_distinct_copies(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    out = str(tmp_path / "dedupe")
    got = quality_jobs.dedupe_raw_snapshots(spark, root, out)
    want = duck(root).execute(snapshots.DEDUPE_RAW_SNAPSHOTS_SQL).fetchall()
    from tests.oracle import assert_rows_match

    assert_rows_match(rows_of(got), want)
    (version,) = [p for p in (tmp_path / "dedupe").iterdir()]
    con = duck(root)
    for name in snapshots.RAW_TABLE_NAMES:
        written = spark.read.parquet(str(version / name))
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchall()[0][0]
        assert written.count() == distinct
        assert written.distinct().count() == distinct


def test_assign_fact_ids_dense_and_stable(spark, sf001):
    got = rows_of(quality_jobs.assign_fact_ids(spark, sf001))
    con = duck(sf001)
    sizes = {
        "engagement_fact": con.execute("SELECT count(*) FROM raw_posts").fetchall()[0][0],
        "news_fact": con.execute("SELECT count(*) FROM raw_articles").fetchall()[0][0],
        "crypto_price_fact": con.execute("SELECT count(*) FROM raw_coins").fetchall()[0][0],
    }
    for table, n in sizes.items():
        ids = sorted(i for t, i in got if t == table)
        assert ids == list(range(1, n + 1))


def test_late_snapshot_arrivals_brute_force(spark, sf001):
    got = {(f, b): (n, late) for f, b, n, late in rows_of(quality_jobs.late_snapshot_arrivals(spark, sf001))}
    con = duck(sf001)
    want = {}
    for name in snapshots.RAW_TABLE_NAMES:
        rows = con.execute(
            f"SELECT batch_id, file_row_number FROM read_parquet('{sf001}/{name}.parquet', file_row_number=true)"
        ).fetchall()
        first = {}
        for b, pos in rows:
            first[b] = min(first.get(b, pos), pos)
        batches = sorted(first)
        for b in batches:
            newer = [first[x] for x in batches if x > b]
            if not newer:
                continue
            cut = min(newer)
            mine = [pos for x, pos in rows if x == b]
            late = sum(1 for pos in mine if pos > cut)
            if late:
                want[(name, b)] = (len(mine), late)
    assert got == want


def test_gap_sessions_brute_force(spark):
    from feedmart.operators.sessions import gap_sessions

    # Times in seconds for two groups, with equal times, exact gaps and long runs.
    data = [("a", t) for t in (0, 0, 100, 1900, 3701, 3701, 5000, 9000, 9000, 10800, 12600, 14401)]
    data += [("b", t) for t in range(0, 20000, 1799)] + [("c", 5)]
    df = spark.createDataFrame(data, "g string, t long")
    got = sorted(tuple(r) for r in gap_sessions(df, "g", "t", 1800).collect())
    want = []
    for g in sorted({g for g, _ in data}):
        ts = sorted(t for x, t in data if x == g)
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if t - prev > 1800:
                want.append((g, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((g, start, prev, n))
    assert got == sorted(want)
