"""Document fingerprints from spot signatures, as column expressions.

Common words mark the running text of a page.  The first content words after each of them form
a chain, a spot signature, and the set of a text's chains is its fingerprint: it survives edits
elsewhere in the text, and menus or lists without common words add nothing to it.  A text that has
few common words altogether, such as a table or one in another language, has a chain at every
content word instead.  Two sets are alike by their Jaccard index, and sets whose sizes alone keep
them apart are not compared.

To find the near copies in a table, sets are partitioned by size and by their rarest signatures, of
which two near copies share at least one.  There, each set is compared with one pivot.  What that
connects needs no further comparison, so a group of many near copies is never compared in pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.simhash import components
from tidewater.session import work_dir

#: Common English, French, Spanish and German words.
ANCHORS = """
a about after all also an and are as at be been but by can for from had has have he her his if in into is it its more no
not of on one or our out she so that the their there they this to up was we were what when which who will with would you
au aux avec ce dans des du elle en est et il la le les leur mais ne ou par pas plus pour qui que se son sur un une
al como con de del el ella es esta las lo los más para pero por se sin su sus una y
als auch auf aus bei das dem den der des die ein eine einen er für im ist mit nach nicht sich sie sind und von zu zum
""".split()
#: Content words in a chain.
CHAIN = 2
#: A text with more content words than this for each spot signature has a chain at every one of them.
SPARSE = 5
#: A text with at most so many content words is also known by its single words.
SHORT = 8
#: From this likeness on, two texts are near copies.
NEAR = 0.8


def _marked(text: Column, anchors: list[str] | None) -> Column:
    """The words of a text, each after a blank, with a # in place of the anchors before a word."""
    common = "|".join(sorted(set(anchors or ANCHORS), key=lambda word: (-len(word), word)))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    return F.regexp_replace(words, rf"(?> (?:{common})(?= ))+ ", " #")


def _chains(marked: Column, start: str, chain: int) -> Column:
    """The hashed chains that follow each ``start``."""
    found = F.regexp_extract_all(marked, F.lit(rf"{start}(?=([^ ]+(?: [^ ]+){{{chain - 1}}}))"), F.lit(1))
    return F.transform(found, lambda words: F.xxhash64(F.translate(words, "#", "")))


def spots(text: Column, anchors: list[str] | None = None, chain: int = CHAIN) -> Column:
    """The distinct hashed chains of a text, sorted.

    A chain is the ``chain`` content words that follow an anchor, whatever anchors stand between
    them.  A text without any, null included, has one signature: the hash of all its characters.
    """
    hashed = _chains(_marked(text, anchors), "#", chain)
    return F.when(F.size(hashed) > 0, F.array_sort(F.array_distinct(hashed))).otherwise(
        F.array(F.xxhash64(F.coalesce(text, F.lit("")))))


def signatures(text: Column, anchors: list[str] | None = None, chain: int = CHAIN) -> Column:
    """The spot signatures of a text, or where they are few, the chains at all its content words.

    The latter include the former, so that a text with few stays like one with enough.  Short
    texts add their single words, common ones too.  A text without words has one signature.
    """
    text = F.coalesce(text, F.lit(""))

    def every(marked: Column) -> Column:
        return _chains(F.regexp_replace(F.translate(marked, "#", ""), " +", " "), " ", chain)

    def single() -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
        return F.when(F.size(words) > 0, F.transform(words, lambda word: F.xxhash64(word))).otherwise(
            F.array(F.xxhash64(text)))

    def chosen(found: Column) -> Column:
        marked, spotted = found["marked"], found["spotted"]
        n_words = F.length(marked) - F.length(F.translate(marked, " ", "")) - 1
        return (F.when(n_words <= SHORT, F.concat(every(marked), single()))
                .when(n_words > SPARSE * F.size(F.array_distinct(spotted)), every(marked)).otherwise(spotted))

    # Each transform of a one-element array names a value, which is then worked out once.
    found = F.transform(F.array(_marked(text, anchors)), lambda marked: F.struct(
        marked.alias("marked"), _chains(marked, "#", chain).alias("spotted")))
    return F.array_sort(F.array_distinct(F.transform(found, chosen)[0]))


def digest(spots_: Column) -> Column:
    """A short name for a set of signatures: equal sets have equal names."""
    return F.md5(F.array_join(spots_.cast("array<string>"), " "))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """The Jaccard index of two sets of signatures, or 0 where their sizes keep it below ``least``."""
    shared = F.size(F.array_intersect(a, b))
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return F.when(small >= least * large, shared / (small + large - shared)).otherwise(F.lit(0.0))


def _cells(sets: DataFrame, least: float) -> DataFrame:
    """``fingerprint``, ``spot`` and ``cell``: where each set of signatures may meet those that are alike.

    Of ``n`` signatures all but ``least * n`` or so can be missing in a near copy, so one of the
    rarest few is shared.  Sizes are cut into bands so wide that near copies are at most one apart.
    """
    n = F.size("own")
    band = F.floor(F.log(n.cast("double")) / math.log(1 / least) + 1e-9)
    spots_ = sets.select("fingerprint", band.alias("band"), (n - F.ceil(least * n - 1e-9) + 1).alias("enough"),
                         F.explode("own").alias("spot"))
    counts = spots_.groupBy("spot").agg(F.count("*").alias("sets"))
    rarest = Window.partitionBy("fingerprint").orderBy("sets", "spot")
    return (spots_.join(counts, "spot").withColumn("place", F.row_number().over(rarest))
            .where("place <= enough and sets > 1")
            .select("fingerprint", "spot", F.explode(F.array("band", F.col("band") + 1)).alias("cell")))


def near_copies(spark: SparkSession, docs: DataFrame, least: float = NEAR) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``class_id`` for each row of ``docs``.

    Texts whose signatures have a Jaccard index of ``least`` (above 0, below 1) or more are linked, and
    documents that links connect share the least ``doc_id`` among them.  No link is lost.  Null texts are
    like empty ones.  A missing id is never the least; repeated rows stay.
    """
    work_dir(spark)
    printed = (docs.select("doc_id", signatures(F.col("text")).alias("own"))
               .select("doc_id", digest(F.col("own")).alias("fingerprint"), "own").checkpoint())
    sets = printed.select("fingerprint", "own").dropDuplicates(["fingerprint"])
    cells = _cells(sets, least).checkpoint()
    key = ["spot", "cell"]

    def alike(pairs: DataFrame) -> DataFrame:
        return (pairs.distinct().join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
                .where(likeness(F.col("of_a"), F.col("of_b"), least) >= least).select("a", "b"))

    pivots = cells.groupBy(key).agg(F.min("fingerprint").alias("a"))
    links = alike(cells.join(pivots, key).where("a != fingerprint").select("a", F.col("fingerprint").alias("b"))).checkpoint()
    # Sets of a cell that are not connected to most others there are compared with all of it.
    roots = components(spark, links)
    placed = (cells.join(roots, cells.fingerprint == roots.node, "left")
              .select(*key, "fingerprint", F.coalesce("root", "fingerprint").alias("root")).checkpoint())
    main = (placed.groupBy(*key, "root").count().groupBy(key)
            .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1"))
    rest = placed.join(main, key).where("root != main").select(*key, F.col("fingerprint").alias("a"), F.col("root").alias("root_a"))
    others = alike(rest.join(placed, key).where("root != root_a")
                   .select(F.least("a", "fingerprint").alias("a"), F.greatest("a", "fingerprint").alias("b")))
    roots = components(spark, links.union(others))
    found = (printed.select("doc_id", "fingerprint").join(roots, F.col("fingerprint") == F.col("node"), "left")
             .select("doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root")))
    classes = found.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return found.join(classes, "root").select("doc_id", "fingerprint", "class_id")
