"""Operators on small rows built here, including NULLs, repeats and odd text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.functions.expressions import integer_key, natural_order, split_name
from shoplake.operators.checks import KeyViolation, check_primary_key, source_freshness
from shoplake.operators.incremental import detect_changes, keep_stable_keys, upsert
from shoplake.operators.keys import assign_keys, lookup_key
from shoplake.session import new_run_dir
from shoplake.sources.store import TableStore, _key_digests


def test_natural_order_numbers_first_then_code_points_then_null(spark):
    ids = ["10", "2", "b", "A", None, "002x", "Z", "9", "é", "", "000", "02", "1" + "0" * 40,
           "9" * 39]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r.id for r in df.orderBy(*natural_order("id")).collect()]
    assert got == ["000", "02", "2", "9", "10", "9" * 39, "1" + "0" * 40,
                   "", "002x", "A", "Z", "b", "é", None]


def test_assign_keys_is_dense_and_ordered(spark):
    rows = [(f"{i % 37}", i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(7)
    keyed, n = assign_keys(df, "k", natural_order("id") + [F.col("v").asc_nulls_last()],
                           start_after=100)
    assert n == 500
    got = keyed.orderBy("k").collect()
    assert [r.k for r in got] == list(range(101, 601))
    expected = sorted(rows, key=lambda r: (int(r[0]), r[1]))
    assert [(r.id, r.v) for r in got] == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text("0123ab", max_size=3)),
                          st.integers(0, 3)), min_size=0, max_size=60),
       st.integers(1, 6))
def test_assign_keys_matches_row_number_for_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "id string, v int").repartition(parts)
    order = natural_order("id") + [F.col("v").asc_nulls_last()]
    keyed, n = assign_keys(df, "k", order)
    assert n == len(rows)
    ref = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    as_set = lambda d: sorted((r.k, r.id, r.v) for r in d.collect())
    assert as_set(keyed) == as_set(ref)


def test_split_name_tokens(spark):
    names = ["Ada Byron", "Cher", "Mary Ann Evans", None, " lead", "a  b", "tab\there x", "Émile Zola"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = df.select(split_name("name", 1).alias("f"), split_name("name", 2).alias("l")).collect()
    assert [(r.f, r.l) for r in got] == [
        ("Ada", "Byron"), ("Cher", ""), ("Mary", "Ann"), (None, None), ("", "lead"),
        ("a", ""), ("tab\there", "x"), ("Émile", "Zola")]


def test_integer_key_reads_digits_and_rejects_text(spark):
    df = spark.createDataFrame([("000012",), (None,), ("99999999999999999999999",)], "s string")
    assert [r.k for r in df.select(integer_key(F.col("s")).alias("k")).collect()] == [12, None, None]
    bad = spark.createDataFrame([("ab-1",)], "s string")
    with pytest.raises(Exception):
        bad.select(integer_key(F.col("s"))).collect()


def test_lookup_key_keeps_unmatched_and_fans_out(spark):
    facts = spark.createDataFrame([("o1", "c1"), ("o2", "c9"), ("o3", None)], "id string, c string")
    dim = spark.createDataFrame([(1, "c1"), (2, "c1"), (3, None)], "k bigint, source_id string")
    got = sorted((r.id, r.k) for r in lookup_key(facts, dim, "c", "source_id", "k").collect())
    assert got == [("o1", 1), ("o1", 2), ("o2", None), ("o3", None)]


def _existing(spark):
    return spark.createDataFrame(
        [(1, "a", "Ada Byron", 5), (2, "b", None, 6), (3, "c", "Cy", None), (4, None, "Nil", 1)],
        "k bigint, sid string, name string, n int")


def test_detect_changes_rules_and_nulls(spark):
    src = spark.createDataFrame(
        [(10, "a", "ADA BYRON", 5),   # case only: not a change
         (11, "b", "Bea", 6),         # NULL -> value: not a change
         (12, "c", "Cy", 7),          # NULL -> value on the strict column: not a change
         (13, "d", "Dee", 1),         # new key
         (14, None, "Nil", 1),        # NULL key: always new
         (15, "a", "Ada King", 5)],   # real change
        "k bigint, sid string, name string, n int")
    rules = [("ignore_case", "name"), ("strict", "n")]
    got = sorted((r.k, r.reason) for r in
                 detect_changes(src, _existing(spark), ["sid"], rules, "reason").collect())
    assert got == [(13, "new"), (14, "new"), (15, "changed")]
    ns = detect_changes(src, _existing(spark), ["sid"], [("null_safe", "n")])
    assert sorted(r.k for r in ns.collect()) == [12, 13, 14]


def test_changed_row_appears_once_however_many_stored_rows_qualify(spark):
    existing = spark.createDataFrame([(1, "a", "x"), (2, "a", "y")], "k bigint, sid string, v string")
    src = spark.createDataFrame([(3, "a", "z")], "k bigint, sid string, v string")
    assert detect_changes(src, existing, ["sid"], [("strict", "v")]).count() == 1


def test_upsert_replaces_by_key_and_keeps_extra_columns(spark):
    existing = _existing(spark).withColumn("extra", F.lit(None).cast("timestamp"))
    applied = spark.createDataFrame([(20, "a", "Ada King", 5), (21, None, "Nil", 1)],
                                    "k bigint, sid string, name string, n int")
    got = upsert(existing, applied, ["sid"])
    assert got.columns == existing.columns
    assert sorted(r.k for r in got.collect()) == [2, 3, 4, 20, 21]


def test_stable_keys_only_first_applied_row_takes_old_key(spark):
    existing = spark.createDataFrame([(4, "a"), (2, "a"), (3, "b")], "k bigint, sid string")
    applied = spark.createDataFrame([(10, "a"), (11, "a"), (12, "c"), (13, None)],
                                    "k bigint, sid string")
    got = sorted(r.k for r in keep_stable_keys(applied, existing, ["sid"], "k").collect())
    assert got == [2, 11, 12, 13]


def test_primary_key_check(spark):
    check_primary_key(spark.createDataFrame([(1,), (2,)], "k bigint"), ["k"])
    with pytest.raises(KeyViolation):
        check_primary_key(spark.createDataFrame([(1,), (1,)], "k bigint"), ["k"])
    with pytest.raises(KeyViolation):
        check_primary_key(spark.createDataFrame([(1,), (None,)], "k bigint"), ["k"])


def test_source_freshness_rounds_down_and_may_be_negative(spark):
    df = spark.createDataFrame([("2025-01-14 23:59:58.5",), ("2025-01-15 00:00:01",), (None,)],
                               "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    r = source_freshness(df, "t", "2025-01-15 00:00:00").first()
    assert r.age_seconds == -1
    r = source_freshness(df.where("t < '2025-01-15'"), "t", "2025-01-15 00:00:00").first()
    assert r.age_seconds == 1


def test_store_failed_check_keeps_previous_version(spark):
    store = TableStore(spark, new_run_dir(spark, "store-test"))
    store.publish("t", spark.createDataFrame([(1,), (2,)], "k bigint"), props={"high_water_mark": 2})
    with pytest.raises(KeyViolation):
        store.publish("t", spark.createDataFrame([(1,), (1,)], "k bigint"),
                      check=lambda w: check_primary_key(w, ["k"]))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2]
    assert store.high_water_mark("t") == 2
    store.add_column("t", "date_name", "timestamp")
    got = store.read("t")
    assert got.columns == ["k", "date_name"] and got.where("date_name IS NULL").count() == 2
    assert store.current("t").number == 2


def _brute_changes(src, existing, rules):
    """Rows of ``src`` that are new or differ from some stored row by a rule."""
    def differs(rule, new, old):
        if rule == "strict":
            return new is not None and old is not None and new != old
        if rule == "ignore_case":
            return new is not None and old is not None and new.lower() != old.lower()
        return new != old  # null_safe: None counts as a value
    out = []
    for row in src:
        same = [e for e in existing if row[1] is not None and e[1] == row[1]]
        if not same:
            out.append((row[0], "new"))
        elif any(differs(r, row[c], e[c]) for e in same for r, c in rules):
            out.append((row[0], "changed"))
    return sorted(out)


_text = st.one_of(st.none(), st.sampled_from(["a", "A", "b", "B b", ""]))
_row = st.tuples(st.one_of(st.none(), st.sampled_from(["hot", "k1", "k2", "k3"])), _text,
                 st.one_of(st.none(), st.integers(0, 2)), st.one_of(st.none(), st.booleans()))


@settings(max_examples=15, deadline=None)
@given(st.lists(_row, max_size=25), st.lists(_row, max_size=25))
def test_detect_changes_matches_brute_force(spark, src_rows, old_rows):
    schema = "k bigint, sid string, name string, n int, flag boolean"
    src = [(i,) + r for i, r in enumerate(src_rows)]
    old = [(100 + i,) + r for i, r in enumerate(old_rows)]
    rules = [("ignore_case", "name"), ("strict", "n"), ("null_safe", "flag")]
    got = detect_changes(spark.createDataFrame(src, schema), spark.createDataFrame(old, schema),
                         ["sid"], rules, "reason")
    idx = {"name": 2, "n": 3, "flag": 4}
    assert sorted((r.k, r.reason) for r in got.collect()) == _brute_changes(
        src, old, [(r, idx[c]) for r, c in rules])


def test_recluster_gives_sorted_non_overlapping_files(spark):
    import pyarrow.parquet as pq
    store = TableStore(spark, new_run_dir(spark, "recluster-test"))
    df = spark.range(0, 5000).selectExpr("(id * 7919) % 5000 AS k").repartition(5)
    store.publish("t", df)
    store.recluster("t", ["k"])
    v = store.current("t")
    ranges = []
    for f in spark.read.parquet(*v.data).inputFiles():
        ks = pq.read_table(f.replace("file://", "")).column("k").to_pylist()
        assert ks == sorted(ks)
        ranges.append((ks[0], ks[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert sorted(r.k for r in store.read("t").collect()) == list(range(5000))


def test_integer_key_fails_without_ansi_mode(spark):
    bad = spark.createDataFrame([("ab-1",)], "s string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="not an integer key"):
            bad.select(integer_key(F.col("s"))).collect()
        ok = spark.createDataFrame([("+7",), ("-3",)], "s string")
        assert [r.k for r in ok.select(integer_key(F.col("s")).alias("k")).collect()] == [7, -3]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_files_to_rewrite_are_found_by_digests_of_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [(i, f"key {i}", None if i % 3 else i) for i in range(40)]
    store.publish("t", spark.createDataFrame(rows, "id long, name string, part long"), cluster_by=["id"])
    held = store.read("t")
    # Neither text keys nor paths are shuffled, and a NULL in a key matches nothing.
    found = _key_digests(held, ["name", "part"], F.crc32(F.col("_metadata.file_name").cast("binary")).alias("__file"))
    assert found.dtypes == [("__key", "bigint"), ("__file", "bigint")]
    assert found.count() == 14
    gone = spark.createDataFrame([("key 3", 3), ("key 4", None), ("key 6", 7)], "name string, part int")
    store.replace_rows("t", ["name", "part"], gone, spark.createDataFrame([(99, "new", 9)], "id long, name string, part long"))
    assert sorted(r.id for r in store.read("t").collect()) == [i for i in range(40) if i != 3] + [99]
