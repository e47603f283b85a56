"""Secrets in documents, told apart by who else has them.

Patterns find assignments, access keys and long hexadecimal strings.  Any other
key-like string is a candidate as well.  A value that several owners share is an
example from some manual; one that only a single owner's documents hold looks live.
Values are compared without the names they are assigned to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.order import let
from shoplake.llm.tables import read_table, stored

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
#: A whole run of key characters, 16 or more, with a digit and a letter among them.
#: Equals signs may only end it; a run before one and a value is a name.
KEY_LIKE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
            r"[A-Za-z0-9+/_-]{16,}+=*+(?![A-Za-z0-9+/_-])")
#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "live")


def matches(text: Column, pattern: str, kind: str, value_group: int = 0, least: int = 1) -> Column:
    """Successive matches as an array of start, kind, end and value.

    Places count characters (code points), the end is exclusive.  Matches whose
    value has fewer than ``least`` characters are dropped, but nothing within
    them is matched again.
    """
    place = lambda whole, gaps, values: F.aggregate(
        F.sequence(F.lit(0), F.size(whole) - 1),
        F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found")),
        lambda so_far, i: let(so_far["at"] + F.length(F.get(gaps, i)), lambda start: F.struct(
            (start + F.length(F.get(whole, i))).alias("at"),
            F.concat(so_far["found"], F.array(F.struct(
                start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (start + F.length(F.get(whole, i))).alias("end"), F.get(values, i).alias("value")))).alias("found"))),
        lambda so_far: so_far["found"])
    all_of = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = let(all_of(0), lambda whole: F.when(F.size(whole) == 0, F.array().cast(FOUND)).otherwise(
        let(F.split(text, pattern, -1), lambda gaps: place(whole, gaps, all_of(value_group) if value_group else whole))))
    return F.filter(found, lambda m: F.length(m["value"]) >= least)


FOUND = "array<struct<start:int,kind:int,end:int,value:string>>"


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def credentials(found: Column) -> Column:
    """The values of matches as key (a hash), start, kind and end, each place once.

    A value ends where its match does.  Equals signs before it and full stops after
    it belong to the text around.
    """
    def credential(m: Column) -> Column:
        value = F.regexp_replace(m["value"], "^=+(?=[^=])", "")
        bare = F.regexp_replace(value, r"(?<=[^.])\.+$", "")
        start = m["end"] - F.length(value)
        return F.struct(F.sha2(bare.cast("binary"), 256).alias("key"), start.alias("start"),
                        F.lit(KINDS.index("live")).alias("kind"), (start + F.length(bare)).alias("end"))

    return F.array_distinct(F.transform(found, credential))


def find_secrets(documents: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Secrets of ``documents`` (doc_id, text), with who else has them.

    Returns doc_id; ``base``, the spans found by pattern; ``live``, the values of
    these and key-like strings that occur in the documents of one ``owner`` only;
    ``shared``, those that others have too; and ``n_shared``, how many these are.
    ``repositories`` is the largest number of repositories that hold one of its
    values.  A NULL text counts as empty; a NULL owner is an owner like any other.
    One row per input row.
    """
    text = F.coalesce("text", F.lit(""))
    spans = lambda m: F.transform(m, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                        s["end"].alias("end")))
    keys = F.filter(matches(text, KEY_LIKE, "live"), lambda m: F.size(F.array_distinct(F.split(m["value"], ""))) > 8)
    found = documents.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("version"), owner.alias("owner"), repository.alias("repository"),
        F.concat(matches(text, ASSIGNMENT, "assign", 2, 6), matches(text, ACCESS_KEY, "access"),
                 matches(text, HEXADECIMAL, "hex")).alias("matched"), keys.alias("keys"))
    found = stored(found.select("doc_id", "version", "owner", "repository", spans(F.col("matched")).alias("base"),
                                credentials(F.concat("matched", "keys")).alias("keys")), "secrets")
    held = found.select("doc_id", "version", "owner", "repository", F.explode("keys").alias("held")) \
        .select("doc_id", "version", "owner", "repository", "held.*")
    # Copies within a repository count once, before anything meets by key.
    spread = (held.groupBy("key", "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("key", "owner").agg(F.sum("one").alias("repositories"))
              .groupBy("key").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (held.join(spread, "key").groupBy("doc_id", "version").agg(
        F.collect_set(F.when(F.col("owners") == 1, F.struct("start", "kind", "end"))).alias("live"),
        F.collect_set(F.when(F.col("owners") > 1, F.struct("start", "kind", "end"))).alias("shared"),
        F.max("repositories").alias("repositories")).withColumnsRenamed({"doc_id": "id", "version": "of"}))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return (found.join(judged, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
            .select("doc_id", "base", F.coalesce("live", none).alias("live"), F.coalesce("shared", none).alias("shared"),
                    F.coalesce(F.size("shared"), F.lit(0)).cast("long").alias("n_shared"),
                    F.coalesce("repositories", F.lit(0)).alias("repositories")))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents.  A source owns its documents, one repository per language."""
    found = find_secrets(read_table(spark, folder, "documents"), F.col("source"), F.struct("source", "lang"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("base", "live")).alias("spans"),
        F.size("live").cast("long").alias("n_live"), "n_shared", "repositories")
