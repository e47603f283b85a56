"""Near-duplicate documents by MinHash signatures and exact confirmation.

Documents are compared by their sets of word shingles.  Equal sets collapse to
one representative.  Representatives that agree in a whole band of signature
minima are candidates; a candidate pair is a link only if the signatures allow
it and the full sets confirm it.  Linked documents form components.

A bucket does not produce all its pairs at once.  In each turn a few of its documents
stand for the rest, and every other one meets those of another component.  Confirmed
links merge components, which closes buckets.  Turns, each with other documents to
meet, go on while they find links in number.  That leaves buckets of documents that are
somewhat alike, such as pages from one template, and links between them that no turn
has met.  There, small buckets compare all their pairs, and the documents of large
ones meet again by their rarest shingles, one of which any two alike sets share.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.tables import read_table, stored, with_texts_read

_UPPER_TO_LOWER = bytes(b + 32 if 65 <= b < 91 else b for b in range(256))


class WordHashes(dict):
    """64-bit hashes of words, remembered while they fit."""

    LIMIT = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@dataclass(frozen=True)
class MinHasher:
    """Shingle sets and signatures: ``bands`` bands of ``rows`` minima each.

    With 25 bands of 5, a pair of similarity 0.8 shares no band once in 20,000.
    """

    words: int = 5
    percent: int = 80
    bands: int = 25
    rows: int = 5

    @cached_property
    def factors(self) -> np.ndarray:
        draw = np.random.default_rng(20_011).integers(0, 1 << 63, (2, self.bands * self.rows), np.uint64)
        draw[0] |= np.uint64(1)
        return draw

    def shingles(self, text: str | None, known: WordHashes) -> np.ndarray:
        """Sorted hashes of the distinct runs of ``words`` words.

        Words are runs without ASCII white space, A-Z in lower case.  A text with
        fewer words is one shingle, one without words has none.
        """
        found = (text or "").encode().translate(_UPPER_TO_LOWER).split()
        if not found:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
        n = max(1, len(found) - self.words + 1)
        mixed = np.full(n, min(len(found), self.words), np.uint64)
        for i in range(min(len(found), self.words)):
            mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest value of each universal hash function over the set."""
        a, b = self.factors
        least = np.full(len(a), np.iinfo(np.uint64).max)
        for i in range(0, len(shingles), 2_048):
            part = shingles[i:i + 2_048, None]
            least = np.minimum(least, (part * a + b).min(axis=0))
        return least

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One key per band; keys of different bands differ."""
        key = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in signature.reshape(self.bands, self.rows).T:
            key = (key ^ row) * np.uint64(0xD6E8FEB86659FD93)
            key ^= key >> np.uint64(32)
        return key.view(np.int64)

    def alike(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether the sets share ``percent`` of their union."""
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= self.percent * (len(a) + len(b) - both) > 0

    def profiles(self, documents: DataFrame) -> DataFrame:
        """doc_id, n_shingles, set_key (equal for equal sets) and band keys."""
        def read(texts: list[str | None]) -> list[list]:
            known, n, keys, bands = WordHashes(), [], [], []
            for text in texts:
                found = self.shingles(text, known)
                n.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(self.band_keys(self.signature(found)) if len(found) else None)
            return [n, keys, bands]

        return with_texts_read(documents.select("doc_id", "text"), "text",
                               "n_shingles long, set_key binary, bands array<long>", read).drop("text")

    def signed(self, documents: DataFrame) -> DataFrame:
        def read(texts: list[str | None]) -> list[list]:
            known = WordHashes()
            return [[self.signature(self.shingles(t, known)).tobytes() for t in texts]]

        return with_texts_read(documents, "text", "signature binary", read)

    def partners(self, n: Column, place: Column) -> tuple[Column, Column]:
        """The fewest and the most shingles of a set that is alike to one of ``n`` and
        has the first shingle in common with it at ``place`` (from 1) of the latter."""
        most = F.floor((100 + self.percent) * (n - place + 1) / self.percent) - n
        return F.ceil(self.percent * n / 100), most

    def shingled(self, documents: DataFrame) -> DataFrame:
        def read(texts: list[str | None]) -> list[list]:
            known = WordHashes()
            return [[self.shingles(t, known).view(np.int64) for t in texts]]

        return with_texts_read(documents, "text", "shingles array<long>", read).drop("text")

    def confirmed(self, pairs: DataFrame, signed: DataFrame) -> DataFrame:
        """The pairs (a, b) whose signatures agree well enough and whose sets are alike."""
        n = self.bands * self.rows
        share = self.percent / 100
        enough = n * share - 5 * (n * share * (1 - share)) ** 0.5

        def read(rows: list[dict]) -> list[list]:
            known, linked = WordHashes(), []
            for r in rows:
                a, b = r["one"], r["other"]
                same = np.frombuffer(a["signature"], np.uint64) == np.frombuffer(b["signature"], np.uint64)
                linked.append(bool(same.sum() >= enough and self.alike(
                    self.shingles(a["text"], known), self.shingles(b["text"], known))))
            return [linked]

        columns = pairs.columns
        side = lambda key, name: signed.select(F.col("doc_id").alias(key), F.struct("text", "signature").alias(name))
        both = (pairs.join(side("a", "one"), "a").join(side("b", "other"), "b")
                .select(*columns, F.struct("one", "other").alias("texts")))
        return with_texts_read(both, "texts", "linked boolean", read).where("linked").select(*columns)


def near_duplicate_components(documents: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose shingle sets are alike.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to.  A document without words, or with a NULL text, is its own component.
    Each row is judged by its own text; a NULL doc_id takes part in no group.
    """
    documents = documents.select("doc_id", "text")
    profiles = stored(hasher.profiles(documents), "profiles")
    # One document stands for all with the same set.
    first = stored(profiles.where("set_key is not null and doc_id is not null").groupBy("set_key")
                   .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                   .select("set_key", "first.*"), "distinct-sets")
    members = first.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    members = members.join(members.groupBy("bucket").count().where("count > 1"), "bucket")
    company = members.groupBy("node").agg(F.sum("count").alias("company"))
    members = stored(members.drop("count").join(company, "node").withColumn("component", F.col("node")), "buckets")
    candidates = members.select(F.col("node").alias("doc_id")).distinct()
    # Candidates grow with the corpus, so they are never broadcast.
    signed = stored(hasher.signed(documents.join(candidates.hint("merge"), "doc_id", "left_semi")), "candidates")

    confirmed, tried, turn = [], None, 0
    while True:
        open_ = _with_hubs(members, turn)
        pairs = _meetings(open_)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        links = stored(hasher.confirmed(pairs, signed), "confirmed")
        tried = pairs.select("a", "b") if tried is None else tried.union(pairs.select("a", "b"))
        n_links = links.count()
        if n_links:
            confirmed.append(links.select("a", "b"))
            members = _merged(open_.select(*members.columns), links)
        # What turns with few links would still find, the last step finds as well.
        if 100 * n_links <= pairs.count():
            break
        turn += 1
    rest = stored(_remaining(members, signed, hasher).join(tried, ["a", "b"], "left_anti"), "pairs")
    links = stored(hasher.confirmed(rest, signed), "confirmed")
    if not links.isEmpty():
        confirmed.append(links)
    groups = connected_components(reduce(DataFrame.union, confirmed)) if confirmed else None

    found = profiles.join(first.select("set_key", F.col("doc_id").alias("node")), "set_key", "left")
    if groups is not None:
        found = found.join(groups, "node", "left")
    else:
        found = found.withColumn("component", F.col("node"))
    return found.select("doc_id", "n_shingles",
                        F.coalesce("component", "node", "doc_id").alias("component_id"))


def _with_hubs(members: DataFrame, turn: int) -> DataFrame:
    """Members of the buckets that hold several components, with who stands for each bucket.

    The first hub is much in company, as the original of many edited copies is; two
    more are of different components.  They change from turn to turn.
    """
    luck = F.lit(1) if turn == 0 else F.pmod(F.xxhash64(F.lit(turn), "node"), F.lit(1_009))
    who = (F.col("component"), F.col("node"))
    draw = F.struct(F.xxhash64(F.lit(turn), "component"), F.xxhash64(F.lit(turn), "node"), *who)
    hubs = (members.groupBy("bucket")
            .agg(F.max(F.struct(F.col("company") * luck, *who)).alias("hub"),
                 F.min(draw).alias("low"), F.max(draw).alias("high"))
            .where("low.component <> high.component")
            .select("bucket", F.array(*(F.struct(f"{h}.component", f"{h}.node") for h in ("hub", "low", "high")))
                    .alias("hubs")))
    return members.join(hubs, "bucket")


def _meetings(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a member and a hub of another component, with their components."""
    others = F.array_distinct(F.filter("hubs", lambda h: h["component"] != F.col("component")))
    met = members.select("component", "node", F.explode(others).alias("hub"))
    first = F.col("node") < F.col("hub.node")
    pick = lambda yes, no: F.when(first, yes).otherwise(F.col(no))
    return met.select(pick(F.col("node"), "hub.node").alias("a"), pick(F.col("hub.node"), "node").alias("b"),
                      F.least("component", "hub.component").alias("low"),
                      F.greatest("component", "hub.component").alias("high")).distinct()


def _remaining(members: DataFrame, signed: DataFrame, hasher: MinHasher, few: int = 16) -> DataFrame:
    """All pairs (a, b) of different components that may be alike and share a bucket.

    Buckets of up to ``few`` documents give every such pair.
    """
    sizes = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("component").alias("low"),
                                           F.max("component").alias("high"))
             .where("low <> high").select("bucket", "size"))
    open_ = stored(members.join(sizes, "bucket").select("bucket", "size", "node", "component"), "open-buckets")
    small = open_.where(F.col("size") <= few).drop("size")
    apart = F.col("component") != F.col("component_")
    near = small.join(small.toDF("bucket", "node_", "component_"), "bucket").where(apart & (F.col("node") < F.col("node_")))
    large = open_.where(F.col("size") > few).select("node", "component").distinct()
    return (near.select("node", "node_").union(_rare_meetings(large, signed, hasher))
            .select(F.least("node", "node_").alias("a"), F.greatest("node", "node_").alias("b")).distinct())


def _rare_meetings(nodes: DataFrame, signed: DataFrame, hasher: MinHasher) -> DataFrame:
    """Pairs (node, node_) of ``nodes`` (node, component) that can be alike by their rarest shingles.

    Each set is ordered from its rarest shingle on.  Where two sets first have one in
    common, enough must follow in both, which limits how far back it stands and how
    much their sizes differ.  Sets meet by shingle and classes of size, so that a
    shingle that all have brings together only those it can be the first for.
    """
    texts = signed.select(F.col("doc_id").alias("node"), "text").join(nodes.hint("merge"), "node")
    sets = stored(hasher.shingled(texts).withColumn("set", F.xxhash64("shingles")), "shingles")
    every = sets.select("node", "component", "set", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = every.groupBy("shingle").agg(F.count("*").alias("spread")).where("spread > 1")
    own = Window.partitionBy("node", "set")
    # Shingles that no other set has come first; they only take up places.
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("spread", "shingle"))
    fewest, most = hasher.partners(F.col("n"), F.col("place"))
    size_class = lambda n: F.floor(F.log(n.cast("double")) / F.log(F.lit(1.05)))
    placed = (every.join(common, "shingle").withColumn("place", place)
              .withColumn("fewest", fewest).withColumn("most", most).where("fewest <= most")
              .select("shingle", "node", "component", "n", "most", size_class(F.col("n")).alias("class"),
                      F.explode(F.sequence(size_class(F.col("fewest")), size_class(F.col("most")))).alias("other")))
    placed = stored(placed, "rare-shingles")
    smaller = placed.where("class <= other").withColumnsRenamed({"class": "low", "other": "high"})
    larger = placed.where("other <= class").withColumnsRenamed({"other": "low", "class": "high"})
    larger = larger.withColumnsRenamed({c: f"{c}_" for c in ("node", "component", "n", "most")})
    return (smaller.join(larger, ["shingle", "low", "high"])
            .where("component <> component_ and n <= most_ and n_ <= most and (low < high or node < node_)")
            .select("node", "node_"))


def _merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members after each component has joined the smallest one it has a link to."""
    joins = links.groupBy("high").agg(F.min("low").alias("low"))
    onward = joins.toDF("low", "lower")
    joins = joins.join(onward, "low", "left").select(F.col("high").alias("component"),
                                                     F.coalesce("lower", "low").alias("to"))
    return stored(members.join(joins, "component", "left")
                  .withColumn("component", F.coalesce("to", "component")).drop("to"), "buckets")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents by four-word shingles, with the one document kept of each."""
    found = near_duplicate_components(read_table(spark, folder, "documents"), MinHasher(words=4))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(documents: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """One document of each component: the one with the smallest doc_id.

    Rows keep their columns.  Of rows that repeat an id and its text, all stay
    together.  Documents without an id stay.
    """
    groups = near_duplicate_components(documents, hasher)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
