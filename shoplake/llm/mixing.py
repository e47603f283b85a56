"""Mixing document sources to target weights.

The corpus is a tree, for example domain, language, source.  A token budget runs
down the tree by the nodes' weights.  A node that cannot use its share leaves the
rest to its siblings; only what a whole family cannot use goes to the family's own
siblings.  Each leaf then takes documents in a seeded order, epoch after epoch,
until its budget is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import read_table, stored

#: Weights of the document forms that stand for domains.
FORM_WEIGHTS = {"note": 0.15, "article": 0.55, "book": 0.3}


def document_form(n_chars: Column) -> Column:
    """note, article or book, by length."""
    return F.when(n_chars < 1_000, "note").when(n_chars < 20_000, "article").otherwise("book")


def word_count(text: Column) -> Column:
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")), F.lit(0)).cast("long")


def leaf_budgets(supply: DataFrame, levels: Sequence[str], total: float,
                 weights: Mapping[str, Mapping[str, float]], flatten: float, max_epochs: int) -> DataFrame:
    """Share ``total`` tokens among leaves.

    ``supply``: one row per leaf, its ``levels`` and ``tokens``.  ``weights`` gives
    the weights of a level's values; a level without an entry weighs its nodes by
    their tokens to the power ``flatten``, and a value missing from an entry gets
    nothing.  Adds ``budget``, at most ``max_epochs`` times the leaf's tokens.
    """
    budgets = None
    for depth, level in enumerate(levels):
        parents = list(levels[:depth])
        keys = [*parents, level]
        nodes = supply.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
        if level in weights:
            given = F.create_map(*(F.lit(x) for pair in weights[level].items() for x in pair))
            weight = F.coalesce(F.try_element_at(given, level), F.lit(0.0))
        else:
            weight = F.pow("tokens", F.lit(flatten))
        nodes = nodes.select(*keys, (F.col("tokens") * max_epochs).cast("double").alias("limit"),
                             weight.cast("double").alias("weight")).where("weight > 0 and limit > 0")
        if budgets is None:
            nodes = nodes.withColumn("given", F.lit(float(total)))
        else:
            same = F.lit(True)
            for p in parents:
                same &= nodes[p].eqNullSafe(budgets[p])
            nodes = nodes.join(budgets, same).select(*(nodes[c] for c in nodes.columns),
                                                     budgets["budget"].alias("given"))
        budgets = _poured(nodes, parents, keys).select(*keys, "budget")
    return budgets


def _poured(nodes: DataFrame, parents: list[str], keys: list[str]) -> DataFrame:
    """Split each family's ``given`` by ``weight``, no node above its ``limit``."""
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    in_turn = family.orderBy(F.col("limit") / F.col("weight"), *keys)
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    after = in_turn.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("given") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = F.col("limit") <= level * F.col("weight")
    nodes = nodes.withColumn("full", full)
    sum_if = lambda cond, c: F.coalesce(F.sum(F.when(cond, F.col(c))).over(family), F.lit(0.0))
    rest = (F.col("given") - sum_if(F.col("full"), "limit")) / sum_if(~F.col("full"), "weight")
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("limit"))
                            .otherwise(F.greatest(F.lit(0.0), rest * F.col("weight"))))


def mix(documents: DataFrame, levels: Mapping[str, Column], total_share: float,
        weights: Mapping[str, Mapping[str, float]], flatten: float = 0.7, max_epochs: int = 2,
        seed: int = 1, epoch: str = "epoch") -> DataFrame:
    """Take documents so that the tokens of the tree's nodes follow their weights.

    ``levels`` names the tree's levels from the top and says how a document's
    columns give their values; NULL is a value like any other.  ``total_share``
    is the wanted number of tokens (words) as a share of all.  Returns the
    documents' columns and ``epoch``, 1 to ``max_epochs``: a document of a small
    source may come once per epoch.  A column that already has the name ``epoch``
    gives way.  A leaf takes whole documents while they fit its budget.  Repeated
    ids keep together in the seeded order.
    """
    names = [f"__level_{n}" for n in levels]
    given = {f"__level_{n}": w for n, w in weights.items()}
    placed = documents.withColumns(dict(zip(names, levels.values())))
    sizes = stored(placed.select("doc_id", *names, word_count(F.col("text")).alias("tokens")), "sizes")
    supply = stored(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "supply")
    total = (supply.agg(F.sum("tokens")).first()[0] or 0) * total_share
    leaves = (supply.join(_renamed(leaf_budgets(supply, names, total, given, flatten, max_epochs), names),
                          _same(names), "left").drop(*(f"{n}_" for n in names))
              .withColumn("budget", F.coalesce("budget", F.lit(0.0)))
              .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens")))
                          .otherwise(0).cast("int"))
              .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")))
    leaves = stored(_renamed(leaves.drop("tokens"), names), "leaves")

    # The last, partial epoch of a leaf ends at a place in its seeded order. Sums
    # by stretches of that order lead to the stretch where it ends.
    place = lambda epochs: F.shiftright(F.xxhash64(F.lit(seed), F.col(epochs) + 1, "doc_id"), 1)
    rows = (sizes.join(leaves, _same(names)).drop(*names).withColumn("place", place("epochs"))
            .withColumn("stretch", F.shiftright("place", 51)))
    leaf = [f"{n}_" for n in names]
    stretches = (rows.groupBy(*leaf, "stretch", "rest").agg(F.sum("tokens").alias("tokens"))
                 .withColumn("end", F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("stretch"))))
    last = (stretches.where("end > rest").groupBy(*leaf)
            .agg(F.min(F.struct("stretch", (F.col("end") - F.col("tokens")).alias("before"))).alias("last"))
            .select(*leaf, "last.*"))
    last = _renamed(last, leaf)
    within = Window.partitionBy(*leaf, "stretch").orderBy("place")
    # A stretch holds about one document in 4,096 of its leaf.
    ends = (rows.join(last, _same(leaf) & (rows["stretch"] == last["stretch"])).drop(last["stretch"])
            .withColumn("end", F.col("before") + F.sum("tokens").over(within))
            .groupBy(*leaf, "stretch").agg(F.max(F.when(F.col("end") <= F.col("rest"), F.col("place"))).alias("cut"))
            .withColumn("cut", F.coalesce("cut", F.shiftleft("stretch", 51) - 1)))
    ends = _renamed(ends.drop("stretch"), leaf)
    plan = stored(leaves.join(ends, _same(leaf), "left")
                  .select(*leaf, F.col("epochs").alias("__epochs"), F.col("cut").alias("__cut")), "plan")

    # No place beyond the cut; a leaf without one takes its whole last epoch, if
    # it has a budget for it at all.
    reached = F.col("__cut").isNull() | (place("__epochs") <= F.col("__cut"))
    taken = F.least(F.col("__epochs") + F.when(reached, 1).otherwise(0), F.lit(max_epochs))
    turns = F.when(taken > 0, F.sequence(F.lit(1), taken)).otherwise(F.array().cast("array<int>"))
    return (placed.join(plan, _same(names)).withColumn("__epoch", F.explode(turns))
            .select(*(c for c in documents.columns if c.lower() != epoch.lower()), F.col("__epoch").alias(epoch)))


def _renamed(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({n: f"{n}_" for n in names})


def _same(names: Sequence[str]) -> Column:
    both = F.lit(True)
    for n in names:
        both &= F.col(n).eqNullSafe(F.col(f"{n}_"))
    return both


def corpus_tree(documents: DataFrame) -> dict[str, Column]:
    """Form, language and source of a document."""
    return {"form": document_form(F.coalesce(F.length("text"), F.lit(0))),
            "lang": F.col("lang"), "source": F.col("source")}


def corpus_mix(documents: DataFrame, epoch: str = "epoch") -> DataFrame:
    """Half as many tokens as ``documents`` have, by form weights and flattened source sizes."""
    return mix(documents, corpus_tree(documents), 0.5, {"form": FORM_WEIGHTS}, epoch=epoch)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, with the epoch and size of each."""
    mixed = corpus_mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "epoch", "lang", "source", word_count(F.col("text")).alias("n_tokens"))


def reweighted(documents: DataFrame) -> DataFrame:
    """The mix with columns unchanged; a document comes once for each of its epochs."""
    return corpus_mix(documents, "__turn").drop("__turn")
