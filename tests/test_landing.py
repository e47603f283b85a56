"""Landing jobs against a brute-force parse with Python's csv module."""

import csv
import io
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shoplake.plans import jobs

# Missing-value spellings of the landing files, restated for the check.
TOKENS = {"NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
          "NaN", "nan", "-nan", "1.#IND"}


def brute_files(folder_dir):
    rows = pq.read_table(os.path.join(folder_dir, "landing_files.parquet")).to_pylist()
    files = {(r["folder"], r["file_name"]): r for r in rows}
    inputs = {k: r for k, r in files.items()
              if "/" not in k[1] and k[1].startswith("raw_") and k[1].endswith(".csv")}
    table = {k: k[1][4:].split(".")[0] for k in inputs}
    per = Counter((k[0], table[k]) for k in inputs)
    out = {}
    for k, r in inputs.items():
        recs = [x for x in csv.reader(io.StringIO(r["body"], newline="")) if x != []]
        if per[(k[0], table[k])] > 1:
            outcome, n = "collision", 0
        elif r["body"] == "":
            outcome, n = "empty", 0
        elif len(recs) <= 1:
            outcome, n = "header_only", 0
        else:
            outcome, n = "loaded", len(recs) - 1
        out[k] = dict(table=table[k], outcome=outcome, n=n, recs=recs, landed_at=r["landed_at"])
    return out


def brute_rows(files, table, columns):
    rows = []
    for (folder, _), f in files.items():
        if f["table"] != table or f["outcome"] != "loaded":
            continue
        header, data = f["recs"][0], f["recs"][1:]
        for rec in data:
            vals = []
            for c in columns:
                v = rec[header.index(c)] if c in header and header.index(c) < len(rec) else None
                vals.append(None if v is None or v == "" or v in TOKENS else v)
            rows.append((folder, *vals))
    return Counter(rows)


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_folder_ingest_report(spark, request, which):
    d = request.getfixturevalue(which)
    files = brute_files(d)
    got = Counter(tuple(r) for r in jobs.landing_folder_ingest(spark, d).collect())
    exp = Counter((k[0], k[1], f["table"], f["outcome"], f["n"]) for k, f in files.items())
    assert got == exp


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_backfill_holds_last_loaded_file(spark, request, which):
    d = request.getfixturevalue(which)
    files = brute_files(d)
    last = {}
    for k, f in sorted(files.items(), key=lambda kv: (kv[1]["landed_at"], kv[0][0])):
        if f["outcome"] == "loaded":
            last[f["table"]] = (f["table"], k[0], k[1], f["n"])
    got = Counter(tuple(r) for r in jobs.landing_backfill(spark, d).collect())
    assert got == Counter(last.values())


@pytest.mark.parametrize("table,columns", [
    ("customers", ["id", "name"]), ("items", ["id", "order_id", "sku"])])
def test_text_entities_match_csv_module(spark, odd_dir, table, columns):
    exp = brute_rows(brute_files(odd_dir), table, columns)
    got = Counter(tuple(r) for r in jobs.landing_typed(spark, odd_dir, table).collect())
    assert got == exp


def test_tweets_keep_quoted_line_breaks(spark, sf_medium):
    exp = brute_rows(brute_files(sf_medium), "tweets", ["id", "user_id", "tweeted_at", "content"])
    got = jobs.landing_tweets_typed(spark, sf_medium).collect()
    # Every good row's text fields equal a brute-force record.
    texts = Counter((r.folder, r.id, r.user_id, r.content) for r in got)
    exp_texts = Counter((k[0], k[1], k[2], k[4]) for k in exp.elements())
    assert texts <= exp_texts
    assert sum(texts.values()) > 0


def test_typed_orders_quarantine_bad_numbers(spark, odd_dir):
    exp = brute_rows(brute_files(odd_dir), "orders",
                     ["id", "customer", "store_id", "ordered_at", "subtotal", "tax_paid",
                      "order_total"])
    got = jobs.landing_orders_typed(spark, odd_dir).collect()
    import re
    good = 0
    for row in exp.elements():
        nums = row[5:]
        ts = row[4]
        ok = all(v is None or re.fullmatch(r"[+-]?[0-9]+", v) for v in nums) and (
            ts is None or re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", ts))
        good += bool(ok)
    assert len(got) == good
