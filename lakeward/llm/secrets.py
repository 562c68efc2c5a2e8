"""Secrets in a corpus: long random-looking strings and values named as secrets, with false findings removed by a random forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.storage import stored

#: A finding without a telling name: at least 16 characters of keys, tokens and encoded bytes, one of them a digit.
CANDIDATE = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*[0-9])[A-Za-z0-9_+/=-]{16,}"
#: Neighbouring words that speak for a secret, and for a harmless identifier.
SECRET_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer)"
#: Any value assigned to such a name: all between quotes, else up to white space without closing punctuation.
NAMED = (
    SECRET_WORDS + r"""([\w.-]{0,64}[\\"'`\])]{0,3}\s*(?:=>|[:=]+)\s*(?:(?:bearer|basic)\s+)?\\?["'`]?)"""
    r"""((?<=\\")[^"\r\n]+?(?=\\")"""
    + "".join(rf"|(?<={q})(?!{q})[^{q}\\\r\n]*+(?:\\.[^{q}\\\r\n]*+)*+(?={q})" for q in "\"'`")
    + r"""|[^\s"'`]\S*?(?=[.,;:)\]}>"'`]*(?:\s|$)))"""
)
#: Noncharacters that mark where a finding with and without a name starts, and where either ends.
_NAMED, _OTHER, _END = "\ufdd0", "\ufdd1", "\ufdd2"
PLAIN_WORDS = r"(?i)(commit|sha|digest|checksum|hash|uuid|guid|version|build|invoice|order|card|phone|http|mailto|file|path)"
#: Words before and after a finding that count as its neighbours.
NEIGHBOURS = 3

SAMPLE_FINDINGS, DICTIONARY_WORDS, TREES = 50_000, 2_000, 40
FEATURES = [
    "length", "digits", "capitals", "symbols", "hexadecimal", "transitions", "dictionary", "in_path", "in_address",
    "assigned", "quoted", "near_secret", "near_plain",
]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of whole texts with the words around it.

    Returns ``doc_id, word_no, word, value, named, before, after``: ``named``
    tells values assigned to the name of a secret, which may hold white
    space; ``word`` is the one that the value starts in.
    """
    marked = F.translate("text", _NAMED + _OTHER + _END, "\ufffd" * 3)
    marked = F.regexp_replace(marked, NAMED, f"$1$2{_NAMED}$3{_END}")
    # What stands in a named value, or is the name before it, is no other finding.
    marked = F.regexp_replace(marked, f"({_NAMED}[^{_END}]*){_END}|({CANDIDATE}+)(?!{_NAMED})", f"$1{_OTHER}$2{_END}")
    marked = F.replace(marked, F.lit(_OTHER + _END), F.lit(_END))
    near = docs.filter(F.col("text").rlike(f"{CANDIDATE}|{NAMED}")).select("doc_id", marked.alias("marked"))
    start = f"[{_NAMED}{_OTHER}]"
    near = near.select(
        "doc_id", F.split("marked", r"\s+").alias("marked_words"),
        F.split(F.regexp_replace("marked", f"[{_NAMED}{_OTHER}{_END}]", ""), r"\s+").alias("words"),
        F.regexp_extract_all("marked", F.lit(f"({start}[^{_END}]+){_END}"), F.lit(1)).alias("value"),
    )
    at = F.transform("marked_words", lambda w, i: F.array_repeat(i, F.regexp_count(w, F.lit(start))))
    rows = near.select("doc_id", "words", F.inline(F.arrays_zip(F.flatten(at).alias("word_no"), F.col("value"))))
    start = F.greatest(F.col("word_no") - NEIGHBOURS, F.lit(0))
    return rows.select(
        "doc_id", "word_no", F.get("words", "word_no").alias("word"), F.substring("value", 2, 2**31 - 1).alias("value"),
        F.startswith("value", F.lit(_NAMED)).alias("named"),
        F.array_join(F.slice("words", start + 1, F.col("word_no") - start), " ").alias("before"),
        F.array_join(F.slice("words", F.col("word_no") + 2, F.lit(NEIGHBOURS)), " ").alias("after"),
    )


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> Column:
    """The corpus's most frequent words of 4 to 12 letters, at most ``size``, as an array."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("w")).filter(F.length("w").between(4, 12))
    top = words.groupBy("w").count().filter("count > 1").orderBy(F.desc("count"), "w").limit(size)
    return F.array(*[F.lit(r.w) for r in top.collect()]).cast("array<string>")


def with_features(found: DataFrame, dictionary: Column) -> DataFrame:
    """Numbers that describe each candidate and its surroundings."""
    value, size, named = F.col("value"), F.length("value"), F.col("named")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    runs = F.filter(F.split(F.lower(value), r"[^a-z]+"), lambda w: F.array_contains(dictionary, w))
    flag = lambda condition: condition.cast("double")
    around = F.concat_ws(" ", "before", "word", "after")
    return found.withColumns({
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "symbols": share("[^A-Za-z0-9]"),
        "hexadecimal": flag(value.rlike("^([0-9a-f]+|[0-9A-F]+)$")),
        "transitions": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"),
        "dictionary": F.length(F.array_join(runs, "")) / size,
        # A password may hold any character, so a named value is a path or an address only as a whole.
        "in_path": flag(F.when(named, value.rlike(r"^([a-z]+:/|[A-Za-z]:\\|\.{0,2}/).*[/\\]")).otherwise(
            F.col("word").rlike(r"://|^\.{0,2}/|\\|\.[a-z]{2,4}$|/.*/"))),
        "in_address": flag(F.when(named, value.rlike(r"^[\w.+-]+@[\w-]+(\.[\w-]+)*\.[a-z]{2,}$")).otherwise(F.col("word").contains("@"))),
        "assigned": flag(named | F.concat_ws(" ", "before", "word").rlike(r"[=:]\s*[\"'(]*[A-Za-z0-9_+/=-]{16,}")),
        "quoted": flag(F.col("word").rlike("[\"'`]")),
        "near_secret": flag(around.rlike(SECRET_WORDS)),
        "near_plain": flag(around.rlike(PLAIN_WORDS)),
    })


def rule_labels(found: DataFrame) -> DataFrame:
    """Label the findings that plain rules decide (column ``label``); the others get none.

    A value of letters and digits assigned to the name of a secret is one.
    A number without such a name, a part of an address or path, or an identifier named as such is not.
    """
    real = "near_secret = 1 AND assigned = 1 AND near_plain = 0 AND transitions > 0.1 AND in_path = 0 AND in_address = 0"
    false = "(digits = 1 AND NOT named) OR in_address = 1 OR in_path = 1 OR (near_plain = 1 AND near_secret = 0) OR dictionary > 0.5"
    return found.withColumn("label", F.when(F.expr(real), 1.0).when(F.expr(false), 0.0))


def score_secrets(found: DataFrame, labelled: DataFrame, sample: int = SAMPLE_FINDINGS) -> DataFrame:
    """Add ``score``, the forest's probability that a finding is a secret.

    ``labelled`` holds findings with their features and a ``label`` of 0 or
    1; the forest learns from at most ``sample`` of them, chosen by a hash.
    Without examples of both kinds nothing can be told apart and every score is 1.
    """
    chosen = stored(labelled.dropna(subset=["label"]).orderBy(F.xxhash64("value", "before"), "doc_id", "word_no").limit(sample), "secret-labels")
    if chosen.select("label").distinct().count() < 2:
        return found.withColumn("score", F.lit(1.0))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=17, featuresCol="features", labelCol="label")
    scored = forest.fit(assembler.transform(chosen)).transform(assembler.transform(found))
    return scored.withColumn("score", F.get(vector_to_array("probability"), F.lit(1))).select(*found.columns, "score")


def secrets_in(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Find secrets in whole documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``labelled`` may hold reviewed findings (the columns of
    ``with_features`` and ``label``); by default the findings that rules
    decide are learned from, and the forest judges all.

    Returns one row per finding: ``doc_id, word_no`` (its word, from 0, in
    the text split at white space), ``n_chars, value_sha256, score`` and
    ``secret`` (score of at least 0.5).  Values themselves are not returned.
    Null and empty texts have no findings; repeated rows repeat theirs; an
    empty table gives no rows.
    """
    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = stored(with_features(find_candidates(plain), common_words(plain)), "findings")
    scored = score_secrets(found, rule_labels(found) if labelled is None else labelled)
    return scored.select(
        "doc_id", F.col("word_no").cast("bigint").alias("word_no"), F.length("value").alias("n_chars"),
        F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"), "score", (F.col("score") >= 0.5).alias("secret"),
    )
