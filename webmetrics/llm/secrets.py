"""Credentials left in text, told from look-alikes by a random forest; all of it in Spark's own expressions.

Every run of 16 or more key characters is a candidate. The forest, fitted by Spark on labelled findings, sees its
length, changes between kinds of characters, how much of it is made of dictionary words, whether it is part of a path,
and the words around it. It drops hashes, ids, file names and placeholders, which patterns alone would report.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: What a candidate looks like, and the score from which it is reported as a secret.
CANDIDATE, THRESHOLD = r"[A-Za-z0-9+/=_\-]{16,}", 0.5
#: Generated findings of each kind to learn from if none are given.
EXAMPLES = 250

#: Words that speak for a secret beside them, and against one.
SECRET_WORDS = "secret|token|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth|bearer|client.?key"
HARMLESS_WORDS = (
    "commit|sha\\d*|md5|checksum|digest|hash|uuid|guid|integrity|revision|etag|build|version|example|sample|dummy|placeholder"
)
#: Common parts of identifiers, file names and placeholders.
DICTIONARY = (
    "access account action address admin api app application array auth back base block body build button cache call change "
    "check class client code column component config connection container content context control count create custom data "
    "date default delete description detail device document edit element email empty enable error event example field file "
    "filter find form format from function get group handler header height help host icon image index info init input insert "
    "instance item java json key label language layout length level library license link list load local log login main manager "
    "map menu message method model module name network node number object open option order org page panel param parent parser "
    "password path placeholder plugin point port position process product profile project property provider public query read "
    "record remove report request reset resource response result role root row rule sample save schema script search secret "
    "section select server service session set setting size sort source start state status stop storage store string style "
    "submit system table tag task template test text theme time title token tool type update upload url user util value version "
    "view web width window with word work write xml your here this that"
).split()


def _features(finding: Column, before: Column, around: Column) -> Column:
    """Features of a candidate, the two words before it and the word that it stands in."""
    length = F.length(finding)

    def share(pattern: str) -> Column:
        return F.regexp_count(finding, F.lit(pattern)) / length

    changes = F.regexp_count(
        finding, F.lit("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])")
    )
    words = "|".join(sorted((word for word in DICTIONARY if len(word) > 2), key=lambda word: (-len(word), word)))
    known = 1 - F.length(F.regexp_replace(F.lower(finding), words, "")) / length
    said = F.lower(F.concat_ws(" ", before, F.split_part(around, finding, F.lit(1))))
    return F.array(
        length.cast("double"),
        changes / length,
        share("[0-9]"),
        share("[A-Z]"),
        share("[/_\\-]"),
        F.size(F.array_distinct(F.split(finding, ""))) / F.least(length, F.lit(32)),
        known,
        finding.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        around.rlike("[/\\\\][^/\\\\]*[/\\\\]|\\.[a-z]{2,4}\\b|://").cast("double"),
        said.rlike(SECRET_WORDS).cast("double"),
        said.rlike(HARMLESS_WORDS).cast("double"),
    )


def example_findings(spark: SparkSession) -> DataFrame:
    """Labelled findings to learn from, made up by rule: random keys beside telling words, and what is mistaken for keys."""
    n = F.col("id")
    hexes, mixed = F.sha2(n.cast("string"), 256), F.translate(F.base64(F.unhex(F.sha2(F.concat(n, F.lit("x")), 256))), "+/=", "Ab9")
    size = (F.pmod(F.xxhash64(n), F.lit(25)) + 20).cast("int")

    def word(i: int) -> Column:
        return F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.xxhash64(n, F.lit(i)), F.lit(len(DICTIONARY))) + 1).cast("int"))

    def pick(words: str) -> Column:
        values = F.array(*map(F.lit, words.split(",")))
        return F.element_at(values, (F.pmod(F.xxhash64(n, F.lit(99)), F.size(values)) + 1).cast("int"))

    keys, plain = pick("token =,api_key =,secret:,password =,the token,access_key =,auth bearer"), F.concat_ws(" ", word(5), word(6))
    named = F.concat_ws("_", *(word(i) for i in range(4)))
    camel = F.concat(word(1), *(F.initcap(word(i)) for i in range(2, 5)))
    kinds = [  # (finding, words before it, word that it stands in, 1 for a secret)
        (F.left(hexes, F.lit(40)), keys, "{}", 1),
        (F.left(hexes, F.lit(32)), keys, '"{}"', 1),
        (F.upper(F.left(hexes, F.lit(40))), F.upper(keys), '"{}"', 1),
        (F.substr(mixed, F.lit(1), size), keys, '"{}"', 1),
        (F.substr(mixed, F.lit(1), size), plain, "api_key={}", 1),
        (F.substr(mixed, F.lit(1), F.lit(40)), plain, "{}", 1),
        (F.left(hexes, F.lit(40)), pick("commit,sha1 digest,revision is,git hash"), "{}", 0),
        (hexes, pick("checksum sha256:,integrity of,md5 hash,build etag"), '"{}"', 0),
        (F.left(hexes, F.lit(40)), plain, "/objects/{}/file.js", 0),
        (F.regexp_replace(F.left(hexes, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), pick("uuid is,request id,trace of"), "{}", 0),
        (named, plain, "{}", 0),
        (named, keys, "{}", 0),
        (camel, keys, "{}()", 0),
        (F.concat_ws("/", *(word(i) for i in range(4))), plain, "/{}.py", 0),
        (F.concat(F.lit("your-"), word(1), F.lit("-token-here")), keys, '"{}"', 0),
        (F.concat(word(1), F.lit("xxxxxxxxxxxxxxxxxxxx")), keys, '"{}"', 0),
        (F.repeat(pick("=,-,_,ab,-="), F.lit(20)), plain, "{}", 0),
        (F.concat(*(F.substr(word(i), F.lit(2)) for i in range(6)), F.lit("tionment")), plain, "{},", 0),
        (F.upper(F.concat(*(F.substr(word(i), F.lit(2)) for i in range(2, 6)), F.lit("tionment"))), plain, "{}!", 0),
    ]
    examples = F.array(
        *(
            F.struct(
                finding.alias("finding"),
                before.alias("before"),
                F.concat(F.lit(around.split("{}")[0]), finding, F.lit(around.split("{}")[1])).alias("around"),
                F.lit(float(secret)).alias("label"),
            )
            for finding, before, around, secret in kinds
        )
    )
    return spark.range(0, EXAMPLES, 1, 1).select(F.explode(examples).alias("x")).select("x.*")


def fit_forest(findings: DataFrame) -> RandomForestClassificationModel:
    """Learn from ``finding``, ``before`` (the two words before it), ``around`` (its word) and ``label`` (1: a secret)."""
    features = array_to_vector(_features(F.col("finding"), F.col("before"), F.col("around"))).alias("features")
    forest = RandomForestClassifier(numTrees=25, maxDepth=8, seed=11)
    return forest.fit(findings.select(features, F.col("label").cast("double").alias("label")))


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel | PipelineModel | None = None) -> DataFrame:
    """Score every candidate in ``docs`` (``doc_id``, ``text``) by ``forest``, or by one that learns from examples.

    Returns a row per candidate: ``doc_id``, ``word_no`` (from 0, words being parted by white space), ``finding``,
    ``score`` from 0 to 1 and ``is_secret``. A word with several candidates gives a row for each. Null and empty texts
    have none; repeated documents give repeated rows; an empty table gives none. Other columns are not read.
    """
    forest = forest or fit_forest(example_findings(docs.sparkSession))
    words = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.concat(F.array(F.lit(""), F.lit("")), F.split("text", r"\s+")).alias("words")
    )
    n = F.size("words") - 2
    in_context = F.arrays_zip(F.slice("words", 1, n).alias("a"), F.slice("words", 2, n).alias("b"), F.slice("words", 3, n).alias("word"))
    numbered = F.transform(in_context, lambda x, i: F.struct(i.alias("word_no"), x["a"].alias("a"), x["b"].alias("b"), x["word"].alias("word")))
    found = words.select("doc_id", F.explode(F.filter(numbered, lambda x: x["word"].rlike(CANDIDATE))).alias("x")).select(
        "doc_id",
        "x.word_no",
        F.concat_ws(" ", "x.a", "x.b").alias("before"),
        F.arrays_zip(
            F.regexp_extract_all("x.word", F.lit(CANDIDATE), F.lit(0)).alias("finding"), F.split("x.word", CANDIDATE).alias("left")
        ).alias("parts"),
    )
    # a candidate's context in its word reaches to the candidates beside it; the one before it may be its name
    parts = F.transform(
        F.slice("parts", 1, F.size("parts") - 1),
        lambda x, i: F.struct(
            x["finding"].alias("finding"),
            F.when(i == 0, F.col("before")).otherwise(F.get("parts", i - 1)["finding"]).alias("before"),
            F.concat(x["left"], x["finding"], F.get("parts", i + 1)["left"]).alias("around"),
        ),
    )
    candidates = found.select("doc_id", "word_no", F.explode(parts).alias("x")).select("doc_id", "word_no", "x.*")
    features = array_to_vector(_features(F.col("finding"), F.col("before"), F.col("around"))).alias("features")
    scored = forest.transform(candidates.select("doc_id", "word_no", "finding", features))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "word_no", "finding", score.alias("score"), (score >= THRESHOLD).alias("is_secret"))


def run_find_secrets(spark, folder: str) -> DataFrame:
    """Possible credentials in all documents."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
