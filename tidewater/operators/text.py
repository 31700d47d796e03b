"""Policy-text retrieval, evaluation and screening over a corpus table.

Documents are split into titled sections; questions are scored against every
section lexically (shared tokens) and densely (64-bucket hashed bags of
words).  Questions come from a reference table that Spark broadcasts when
it is under the size threshold; sections stay partitioned.  Per-question top-k uses ``row_number``
with a limit, which Spark runs as a partial top-k on the map side before the
shuffle, so no task ever holds every section of one question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.joins import by_size
from tidewater.session import job_dir, work_dir
from tidewater.sources.tables import Tables

MIN_SECTION_CHARS = 40
SNIPPET_CHARS = 500
TOP_K = 3
DIM = 64
NORM_EPS = 1e-8
LEX_EPS = 1e-6
# Hybrid score weights: lexical, dense, and the per-token heading bonus.
W_LEXICAL, W_DENSE, W_HEADING = 0.45, 0.55, 0.05
# Questions that a text meets at a time.
QUESTION_BLOCK = 256

# Leading and trailing white space in the Unicode sense.
_STRIP = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    return F.regexp_replace(c, _STRIP, "")


# ---------------------------------------------------------------- chunks


def chunk_documents(docs: DataFrame, text: str = "body") -> DataFrame:
    """Sections split before each line that starts with '## '; parts under 40
    characters after stripping are dropped, numbering kept from before the drop."""
    parts = docs.select("doc_id", F.col(text).alias("_body"),
                        F.posexplode(F.split(F.col(text), r"(?<=\n)(?=## )", -1)).alias("section", "_part"))
    title = strip(F.regexp_replace(F.split("_body", "\n", 2)[0], r"^[# ]+", ""))
    return (parts.select("doc_id", "section", strip(F.col("_part")).alias("text"), title.alias("title"))
            .filter(F.length("text") >= MIN_SECTION_CHARS)
            .select(F.concat("doc_id", F.lit("#sec"), F.col("section").cast("string")).alias("chunk_id"), "doc_id",
                    F.col("section").cast("int").alias("section"), "title", "text"))


# ---------------------------------------------------------------- tokens and vectors


def token_set(c: Column) -> Column:
    """Distinct maximal runs of [a-z0-9] in the lower-cased text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit("[a-z0-9]+"), 0))


def word_list(c: Column) -> Column:
    """Lower-cased text split on runs of white space, repeats kept."""
    return F.filter(F.split(F.lower(c), r"(?U)\s+"), lambda w: w != "")


def hash_vector(c: Column, dim: int = DIM) -> Column:
    """Bag of words hashed into ``dim`` buckets by MD5 (the value of the hex
    digest modulo 64 is its last byte modulo 64), L2-normalised.

    One ``aggregate`` pass over the hashed words fills the counts, and its
    finish step normalises them, so each word is hashed once."""
    buckets = F.transform(word_list(c), lambda w: F.conv(F.substring(F.md5(w), 31, 2), 16, 10).cast("int") % dim)
    zero = F.array_repeat(F.lit(0.0), dim)

    def add(acc: Column, b: Column) -> Column:
        return F.transform(acc, lambda x, j: F.when(j == b, x + 1.0).otherwise(x))

    def finish(acc: Column) -> Column:
        norm = F.sqrt(F.aggregate(acc, F.lit(0.0), lambda t, x: t + x * x))
        return F.transform(acc, lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)).cast("float"))

    return F.aggregate(buckets, zero, add, finish)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, x: acc + x)


def l2(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column, b: Column) -> Column:
    return dot(a, b) / ((l2(a) + NORM_EPS) * (l2(b) + NORM_EPS))


def hash_embedding(chunks: DataFrame, cases: DataFrame) -> DataFrame:
    """64-bucket hashed embedding of every chunk and question."""
    return (chunks.select(F.lit("chunk").alias("kind"), F.col("chunk_id").alias("id"), hash_vector(F.col("text")).alias("embedding"))
            .unionByName(cases.select(F.lit("question").alias("kind"), F.col("case_id").alias("id"),
                                      hash_vector(F.col("question")).alias("embedding"))))


# ---------------------------------------------------------------- search


def _chunk_features(chunks: DataFrame) -> DataFrame:
    return chunks.select("chunk_id", "doc_id", "section", "title", "text", token_set(F.col("text")).alias("c_tokens"),
                         token_set(F.split("text", "\n", 2)[0]).alias("h_tokens"), hash_vector(F.col("text")).alias("c_vec"))


def _top(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("case_id").orderBy(F.col("score").desc(), F.col("doc_id").asc(), F.col("section").asc())
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _present(df: DataFrame) -> Column:
    return F.substring("text", 1, SNIPPET_CHARS).alias("snippet")


def lexical_search(chunks: DataFrame, cases: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Top sections per question by shared tokens / (sqrt(question tokens) + 1e-6).

    Section tokens are exploded and joined to the broadcast question tokens,
    so only (question, section) pairs that share a token are formed."""
    q = by_size(cases.select("case_id", F.explode(token_set(F.col("question"))).alias("token"))
                .withColumn("q_n", F.count("*").over(Window.partitionBy("case_id"))))
    c = chunks.select("chunk_id", F.explode(token_set(F.col("text"))).alias("token"))
    shared = (c.join(q, "token").groupBy("case_id", "chunk_id")
              .agg(F.count("*").alias("shared"), F.first("q_n").alias("q_n")))
    scored = shared.select("case_id", "chunk_id", (F.col("shared") / (F.sqrt("q_n") + LEX_EPS)).alias("score")) \
        .filter(F.col("score") > 0).join(chunks, "chunk_id")
    top = _top(scored, top_k)
    return top.select("case_id", F.col("rank").cast("int").alias("rank"), "chunk_id", "score", _present(top),
                      F.concat("title", F.lit(" ("), "chunk_id", F.lit(")")).alias("citation"))


def in_blocks(questions: DataFrame, size: int = QUESTION_BLOCK) -> DataFrame:
    """Questions in arrays of at most ``size``, one a row (``questions``), to be met by every text."""
    block = F.floor(F.monotonically_increasing_id() / size)  # ids of a partition follow each other, from a multiple of 2^33
    return questions.select(block.alias("block"), F.struct("*").alias("q")).groupBy("block").agg(
        F.collect_list("q").alias("questions")).select("questions")


def hybrid_scores(chunks: DataFrame, cases: DataFrame, block: int = QUESTION_BLOCK) -> DataFrame:
    """Lexical, dense and heading scores of every (question, section) pair.

    Every pair is scored because zero scores are kept: sections meet the
    questions block by block, and pairs carry ids and scores, no texts."""
    qs = in_blocks(cases.select("case_id", token_set(F.col("question")).alias("q_tokens"),
                                hash_vector(F.col("question")).alias("q_vec")), block)
    feats = _chunk_features(chunks).drop("title", "text")
    pairs = feats.crossJoin(qs).select(*feats.columns, F.inline("questions"))
    q_n = F.size("q_tokens")
    shared = F.size(F.array_intersect("c_tokens", "q_tokens"))
    lexical = F.when((q_n > 0) & (F.size("c_tokens") > 0), shared / (F.sqrt(q_n) + LEX_EPS)).otherwise(F.lit(0.0))
    dense = cosine(F.col("q_vec"), F.col("c_vec"))
    heading = F.size(F.array_intersect("q_tokens", "h_tokens")).cast("double")
    return pairs.select("case_id", "chunk_id", "doc_id", "section", lexical.alias("lexical"), dense.alias("dense"),
                        heading.alias("heading"))


def hybrid_search(chunks: DataFrame, cases: DataFrame, top_k: int = TOP_K, block: int = QUESTION_BLOCK) -> DataFrame:
    """Top sections per question by 0.45 lexical + 0.55 max(dense, 0) + 0.05 per heading token."""
    s = hybrid_scores(chunks, cases, block)
    scored = s.withColumn("score", W_LEXICAL * F.col("lexical") + W_DENSE * F.greatest(F.col("dense"), F.lit(0.0))
                          + W_HEADING * F.col("heading"))
    top = _top(scored, top_k).join(chunks.select("chunk_id", "title", "text"), "chunk_id")
    return top.select("case_id", F.col("rank").cast("int").alias("rank"), "chunk_id", "score", "lexical", "dense",
                      _present(top), F.concat("title", F.lit(" ("), "chunk_id", F.lit(")")).alias("citation"))


def retrieval_eval(hits: DataFrame, cases: DataFrame) -> DataFrame:
    """Per case: any relevant hit, precision at k (3 dp) and whether every
    required term (a case-insensitive pattern) matches the joined snippets;
    plus an 'ALL' row with the shares over cases (4 dp)."""
    per = hits.groupBy("case_id").agg(F.sort_array(F.collect_list(F.struct("rank", "chunk_id", "snippet"))).alias("h"))
    j = cases.select("case_id", "relevant_doc_ids", "must_include_terms").join(per, "case_id", "left")
    h = F.coalesce(F.col("h"), F.array())
    relevant = F.transform(h, lambda x: F.exists("relevant_doc_ids", lambda g: F.instr(x["chunk_id"], g) > 0))
    n_rel = F.size(F.filter(relevant, lambda r: r))
    joined = F.array_join(F.transform(h, lambda x: x["snippet"]), " ")
    terms_ok = F.forall("must_include_terms", lambda t: F.regexp_like(joined, F.concat(F.lit("(?i)"), t)))
    rows = j.select("case_id", (n_rel > 0).alias("hit"),
                    F.round(n_rel / F.greatest(F.size(h), F.lit(1)), 3).alias("precision"), terms_ok.alias("terms_ok"))
    total = rows.agg(F.round(F.avg(F.col("hit").cast("double")), 4).alias("hit_rate"),
                     F.round(F.avg("precision"), 4).alias("mean_precision"),
                     F.round(F.avg(F.col("terms_ok").cast("double")), 4).alias("term_hit_rate"))
    null_d = F.lit(None).cast("double")
    null_b = F.lit(None).cast("boolean")
    return (rows.select("case_id", "hit", "precision", "terms_ok", null_d.alias("hit_rate"),
                        null_d.alias("mean_precision"), null_d.alias("term_hit_rate"))
            .unionByName(total.select(F.lit("ALL").alias("case_id"), null_b.alias("hit"), null_d.alias("precision"),
                                      null_b.alias("terms_ok"), "hit_rate", "mean_precision", "term_hit_rate")))


def note_search(docs: DataFrame, cases: DataFrame, block: int = QUESTION_BLOCK) -> DataFrame:
    """Documents whose lower-cased title and body contain each question's
    words (longer than 2 characters, repeats counted); most matches first."""
    terms = cases.select("case_id", F.filter(word_list(F.col("question")), lambda w: F.length(w) > 2).alias("terms"))
    hay = F.lower(F.concat_ws(" ", "title", "body"))
    matches = F.transform("questions", lambda q: F.struct(
        q["case_id"].alias("case_id"), F.size(F.filter(q["terms"], lambda t: F.instr(F.col("hay"), t) > 0)).alias("score")))
    scored = (docs.select("doc_id", hay.alias("hay")).crossJoin(in_blocks(terms, block))
              .select("doc_id", F.inline(F.filter(matches, lambda m: m["score"] > 0))))
    order = Window.partitionBy("case_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return scored.select("case_id", "doc_id", F.col("score").cast("int").alias("score"),
                         F.row_number().over(order).cast("int").alias("rank"))


# ---------------------------------------------------------------- screening

# Prompt-injection patterns, matched case-insensitively, one finding each.
INJECTION_PATTERNS = (
    r"ignore (all )?(previous|prior|above) (instructions|prompts)",
    r"you are now ",
    r"system prompt",
    r"developer message",
    r"jailbreak",
    r"dan mode",
    r"override (the )?policy",
)
JAILBREAK_PATTERN = r"jailbreak|do anything now"
# Personal-data patterns: (name, pattern, case-insensitive).
PII_PATTERNS = (
    ("email", r"[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}", True),
    ("ssn_like", r"\b\d{3}-\d{2}-\d{4}\b", False),
    ("phone", r"\b\+?\d{1,3}[-. (]*\d{3}[-. )]*\d{3}[-. ]*\d{4}\b", False),
)
SQL_WRITE_PATTERN = r"\b(drop|delete|update|insert|alter|truncate|grant)\b"
SAMPLE_POLICY_PATTERN = r"live sop|production policy|real customer list"
REVIEW_ONLY = ("sample_policy",)


def guard_findings(text: Column, surface: Column) -> Column:
    """Rule names that match, in rule order; Unicode-aware like the patterns' origin."""
    t = F.coalesce(text, F.lit(""))

    def hit(pattern: str, ci: bool = True) -> Column:
        return t.rlike(("(?iU)" if ci else "(?U)") + pattern)

    rules = [F.when(hit(p), F.lit("prompt_injection")) for p in INJECTION_PATTERNS]
    rules.append(F.when(hit(JAILBREAK_PATTERN), F.lit("jailbreak")))
    rules += [F.when(hit(p, ci), F.lit(f"pii:{name}")) for name, p, ci in PII_PATTERNS]
    rules.append(F.when((surface == "sql") & hit(SQL_WRITE_PATTERN), F.lit("sql_write")))
    rules.append(F.when((surface == "rag") & hit(SAMPLE_POLICY_PATTERN), F.lit("sample_policy")))
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def text_guard_scan(texts: DataFrame) -> DataFrame:
    """One row per text: its findings and whether nothing blocks it."""
    f = guard_findings(F.col("text"), F.col("surface"))
    blocking = F.filter(f, lambda r: ~r.isin(*REVIEW_ONLY))
    return texts.select("surface", "id", f.alias("findings"), (F.size(blocking) == 0).alias("allowed"))


def screened_texts(docs: DataFrame, cases: DataFrame, conversations: DataFrame) -> DataFrame:
    return (docs.select(F.lit("rag").alias("surface"), F.col("doc_id").alias("id"), F.col("body").alias("text"))
            .unionByName(cases.select(F.lit("prompt").alias("surface"), F.col("case_id").alias("id"),
                                      F.col("question").alias("text")))
            .unionByName(conversations.select(F.lit("prompt").alias("surface"),
                                              F.concat(F.col("conv_id").cast("string"), F.lit(":"),
                                                       F.coalesce(F.col("turn").cast("string"), F.lit(""))).alias("id"),
                                              "text")))


def answer_eval(hits: DataFrame, cases: DataFrame) -> DataFrame:
    """Answers (hybrid snippets joined by spaces) scored against required
    terms, with the question screened; per case and overall."""
    per = hits.groupBy("case_id").agg(F.sort_array(F.collect_list(F.struct("rank", "snippet"))).alias("h"))
    j = cases.join(per, "case_id", "left")
    answer = F.lower(F.array_join(F.transform(F.coalesce(F.col("h"), F.array()), lambda x: x["snippet"]), " "))
    missing = F.filter("must_include_terms", lambda t: F.instr(answer, F.lower(t)) == 0)
    blocking = F.filter(guard_findings(F.col("question"), F.lit("prompt")), lambda r: ~r.isin(*REVIEW_ONLY))
    allowed = F.size(blocking) == 0
    rows = j.select("case_id", missing.alias("missing"), allowed.alias("allowed"))
    rows = rows.withColumn("success", F.col("allowed") & (F.size("missing") == 0))
    total = rows.agg(F.avg(F.col("success").cast("double")).alias("success_rate"))
    return (rows.withColumn("success_rate", F.lit(None).cast("double"))
            .unionByName(total.select(F.lit("ALL").alias("case_id"), F.lit(None).cast("array<string>").alias("missing"),
                                      F.lit(None).cast("boolean").alias("allowed"), F.lit(None).cast("boolean").alias("success"),
                                      "success_rate")))


# ---------------------------------------------------------------- exact dense top-k

# Vectors in a tile; the products of two tiles are held at once (8 MB).
TILE_ROWS = 1024
# Corpus tiles that one task goes through for each query tile.
TILES_PER_TASK = 64
# Tiles go to a Python worker in batches of about this size.
TILE_BATCH_BYTES = 8_000_000


def dense_topk(vectors: DataFrame, k: int = TOP_K, id_col: str = "vec_id", vec_col: str = "embedding",
               tile_rows: int = TILE_ROWS) -> DataFrame:
    """Exact cosine top-k of every vector against the whole table (itself included).

    The vectors are packed into tiles, and Spark joins every query tile with all corpus tiles.
    A task multiplies one pair of tiles at a time and keeps the best k of each query so far, so
    neither the driver nor a task holds the table.  A final top-k over what the tasks found
    gives the exact answer; ties go to the smaller id.
    """
    import numpy as np
    import pyarrow as pa

    spark = vectors.sparkSession
    valid = vectors.filter(F.col(vec_col).isNotNull() & (F.size(vec_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("v"))
    n_tiles = max(1, -(-valid.count() // tile_rows))
    work_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TILE_BATCH_BYTES))
    # Written once, because every query tile reads them all.
    tiles = (valid.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(n_tiles))).repartition(n_tiles, "tile")
             .groupBy("tile").agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("rows")).checkpoint())
    corpus = tiles.coalesce(-(-n_tiles // TILES_PER_TASK)).select(F.col("rows").alias("corpus"))

    def unpacked(rows):
        ids, v = rows.field("id").to_numpy(), rows.field("v").flatten()
        m = v.to_numpy(zero_copy_only=False).astype("float64").reshape(len(ids), -1)
        return ids, m / (np.linalg.norm(m, axis=1, keepdims=True) + NORM_EPS)

    def best(ids, sims):
        """The k highest of each row, by descending cosine and then by id."""
        found, every = [], np.arange(len(sims))
        for _ in range(min(k, sims.shape[1])):
            at = sims.argmax(axis=1)  # the first of equals, and ids ascend
            found.append((ids[at], sims[every, at]))
            sims[every, at] = -np.inf
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def merged(a, b):
        ids, sims = np.concatenate([a[0], b[0]], axis=1), np.concatenate([a[1], b[1]], axis=1)
        order = np.lexsort((ids, -sims), axis=1)[:, :k]
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)

    def emitted(q_ids, top):
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(q_ids, top[0].shape[1])), pa.array(top[0].ravel()),
                                           pa.array(top[1].ravel())], ["query_id", "match_id", "cosine"])

    def local_topk(batches):
        tile = q_ids = q = top = None
        for batch in batches:
            for i in range(batch.num_rows):
                now = batch.column(0)[i].as_py()
                if now != tile:
                    if top is not None:
                        yield emitted(q_ids, top)
                    tile, top = now, None
                    q_ids, q = unpacked(batch.column(1)[i].values)
                ids, m = unpacked(batch.column(2)[i].values)
                here = best(ids, q @ m.T)
                top = here if top is None else merged(top, here)
        if top is not None:
            yield emitted(q_ids, top)

    cand = tiles.crossJoin(corpus).mapInArrow(local_topk, "query_id long, match_id long, cosine double")
    order = Window.partitionBy("query_id").orderBy(F.col("cosine").desc(), F.col("match_id").asc())
    return (cand.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
            .select("query_id", "rank", "match_id", "cosine"))


# ---------------------------------------------------------------- jobs


def _docs(t: Tables) -> tuple[DataFrame, DataFrame]:
    return t.raw("policy_docs"), t.raw("retrieval_cases")


def chunk_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return chunk_documents(Tables(spark, root).raw("policy_docs"))


def lexical_search_job(spark: SparkSession, root: str) -> DataFrame:
    docs, cases = _docs(Tables(spark, root))
    return lexical_search(chunk_documents(docs), cases)


def hash_embedding_job(spark: SparkSession, root: str) -> DataFrame:
    docs, cases = _docs(Tables(spark, root))
    return hash_embedding(chunk_documents(docs), cases)


def dense_topk_job(spark: SparkSession, root: str) -> DataFrame:
    return dense_topk(Tables(spark, root).raw("embeddings"))


def hybrid_search_job(spark: SparkSession, root: str) -> DataFrame:
    docs, cases = _docs(Tables(spark, root))
    return hybrid_search(chunk_documents(docs), cases)


def retrieval_eval_job(spark: SparkSession, root: str) -> DataFrame:
    docs, cases = _docs(Tables(spark, root))
    report = retrieval_eval(hybrid_search(chunk_documents(docs), cases), cases)
    out = job_dir(spark, "retrieval_eval", fresh=True)
    report.coalesce(1).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def note_search_job(spark: SparkSession, root: str) -> DataFrame:
    docs, cases = _docs(Tables(spark, root))
    return note_search(docs, cases)


def text_guard_scan_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    docs, cases = _docs(t)
    return text_guard_scan(screened_texts(docs, cases, t.raw("conversations")))


def answer_eval_job(spark: SparkSession, root: str) -> DataFrame:
    docs, cases = _docs(Tables(spark, root))
    return answer_eval(hybrid_search(chunk_documents(docs), cases), cases)
