"""Properties of shards, dedup and the seeded order, checked against brute force."""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from captionprep.operators.corpus import dedup_by_key, shuffled_positions, survivor_order
from captionprep.operators.sharding import assign_shards

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_shard(x: int, n: int, k: int) -> int:
    """Contiguous layout: the first ``n mod k`` shards hold one row more."""
    q, r = divmod(n, k)
    return x // (q + 1) if x < r * (q + 1) else r + (x - r * (q + 1)) // q


@SETTINGS
@given(
    sizes=st.lists(st.integers(0, 120), min_size=1, max_size=4),
    k=st.integers(1, 150),
    partitions=st.integers(1, 5),
)
def test_shards_cover_every_row_once_and_differ_by_at_most_one(spark, sizes, k, partitions):
    data = [(f"f{j}", i) for j, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(data, "source_file string, row_index bigint").repartition(partitions)
    out = assign_shards(df, n_shards=k).collect()
    assert len(out) == len(data)
    counts: dict[tuple[str, int], int] = {}
    for r in out:
        n = sizes[int(r.source_file[1:])]
        assert r.shard_id == brute_shard(r.row_index, n, k)
        counts[(r.source_file, r.shard_id)] = counts.get((r.source_file, r.shard_id), 0) + 1
    for j, n in enumerate(sizes):
        per = [counts.get((f"f{j}", s), 0) for s in range(k)]
        assert sum(per) == n and max(per) - min(per) <= 1


ROWS = st.lists(
    st.tuples(
        st.integers(0, 30),
        st.sampled_from([None, "u", "U", "u "]),
        st.sampled_from([None, "", "t", "\u00e9", "e\u0301"]),
        st.one_of(st.none(), st.integers(0, 3)),
    ),
    max_size=40,
)


@SETTINGS
@given(rows=ROWS, partitions=st.integers(1, 4))
def test_dedup_keeps_the_first_row_per_key_and_is_idempotent(spark, rows, partitions):
    df = spark.createDataFrame(rows, "SAMPLE_ID bigint, URL string, TEXT string, WIDTH int").repartition(
        partitions
    )
    order = survivor_order(df)
    out = sorted(map(tuple, dedup_by_key(df, ["URL", "TEXT"], order).collect()), key=repr)

    def sort_key(r):
        # Ascending with NULL first, SAMPLE_ID then the other columns.
        return tuple((v is not None, v) for v in r)

    best: dict[tuple, tuple] = {}
    for r in rows:
        k = (r[1], r[2])
        if k not in best or sort_key(r) < sort_key(best[k]):
            best[k] = r
    assert out == sorted(best.values(), key=repr)
    again = dedup_by_key(spark.createDataFrame(out, df.schema), ["URL", "TEXT"], order)
    assert sorted(map(tuple, again.collect()), key=repr) == out


@SETTINGS
@given(ids=st.sets(st.integers(-10**12, 10**12), max_size=60), partitions=st.integers(1, 6), seed=st.integers(0, 99))
def test_seeded_positions_are_a_permutation_in_md5_order(spark, ids, partitions, seed):
    df = spark.createDataFrame([(i,) for i in ids], "SAMPLE_ID bigint").repartition(partitions)
    got = {r.SAMPLE_ID: r.position for r in shuffled_positions(df, seed, ["SAMPLE_ID"]).collect()}
    want = sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
    assert got == {i: p for p, i in enumerate(want)}


@SETTINGS
@given(
    corpus=st.lists(st.tuples(st.integers(0, 9), st.one_of(st.none(), st.integers(0, 4))), max_size=60),
    scores=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 3)), max_size=12),
    hot_key_rows=st.sampled_from([None, 1, 3, 10]),
    rows_per_salt=st.integers(1, 5),
    sample_fraction=st.sampled_from([1.0, 0.5]),
)
def test_salted_score_join_matches_brute_force(spark, corpus, scores, hot_key_rows, rows_per_salt, sample_fraction):
    from captionprep.operators.corpus import attach_scores

    c = spark.createDataFrame(corpus, "SAMPLE_ID int, hash bigint").repartition(3)
    s = spark.createDataFrame([(h, float(p)) for h, p in scores], "hash bigint, prediction double")
    out = attach_scores(c, s, hot_key_rows=hot_key_rows, rows_per_salt=rows_per_salt,
                        sample_fraction=sample_fraction)
    got = sorted(map(tuple, out.collect()), key=repr)
    want = []
    for sample_id, h in corpus:
        hits = [float(p) for sh, p in scores if h is not None and sh == h]
        for p in hits or [None]:
            want.append((h, sample_id, p))
    assert got == sorted(want, key=repr)
