"""Credentials in texts: candidate strings, and a random forest that removes false positives.

Built from DataFrame functions and Spark ML only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: A candidate: at least 8 characters of the alphabets that keys are written in, with a digit or a capital inside.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9]|[A-Za-z+/_-]*?[a-z][A-Z])[A-Za-z0-9+/_-]{8,}+={0,2}"

#: What every text with a candidate has: a digit, or a capital after a small letter.
CLUE = "[0-9]|[a-z][A-Z]"

#: How many characters of a word still count as near a candidate behind them.
NEAR = 64

#: Parts of names and paths; a random string has few of them.
DICTIONARY = [
    "access", "account", "admin", "agent", "amount", "api", "archive", "article", "asset", "author", "backup",
    "build", "cache", "category", "channel", "client", "cloud", "com", "comment", "config", "content", "count",
    "customer", "data", "date", "default", "delete", "demo", "dev", "document", "download", "draft", "edit",
    "email", "event", "example", "export", "fail", "file", "filter", "final", "folder", "form", "group", "handler",
    "header", "hello", "home", "html", "http", "https", "id", "image", "import", "index", "info", "input", "insert",
    "invoice", "item", "job", "json", "key", "lang", "level", "library", "link", "list", "local", "log", "login",
    "mail", "main", "manager", "map", "menu", "message", "model", "module", "name", "net", "news", "node", "number",
    "object", "option", "order", "org", "output", "page", "parser", "part", "password", "path", "payment", "photo",
    "placeholder", "plan", "point", "post", "price", "print", "product", "profile", "project", "public", "query",
    "queue", "read", "record", "release", "report", "request", "response", "result", "role", "row", "sample",
    "schema", "script", "search", "secret", "section", "server", "service", "session", "setting", "shop", "size",
    "sort", "source", "start", "state", "static", "status", "stock", "store", "string", "style", "system", "table",
    "tag", "task", "team", "temp", "template", "test", "text", "theme", "time", "title", "token", "tool", "total",
    "type", "update", "upload", "url", "user", "util", "value", "version", "video", "view", "web", "widget",
    "window", "worker", "www", "xml", "year", "your", "zone",
]

SECRET_WORDS = r"(?i)token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
DIGEST_WORDS = r"(?i)commit|revision|sha-?\d*\b|md5|checksum|digest|hash|integrity|uuid|guid|etag|build|image"
TRIAL_PATHS = r"(?i)test|spec|fixture|example|sample|mock|demo|docs?/"

FEATURES = ["length", "changes", "digits", "capitals", "rare_pairs", "variety", "covered", "trial_path",
            "near_secret", "near_digest", "assigned"]


def candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """A row per candidate string: the columns ``keep``, ``path, word_at, candidate, before``.

    ``docs`` has ``text`` and ``source``, which serves as path.  ``word_at``
    counts words between white space from 0; a word can hold many candidates.
    ``before`` ends with what the word has directly before the candidate, such
    as ``api_key="``, after the end of the three words ahead.
    """
    found = docs.where(F.col("text").rlike(CLUE) & F.col("text").rlike(CANDIDATE))
    words = F.split("text", r"\s+")

    def nearest(text: Column) -> Column:
        return F.substring(text, -NEAR, NEAR)

    def named(gaps: Column, hits: Column, i: Column) -> Column:
        """The text since the last candidate; if it names nothing, as inside a dotted token, up to two more parts."""
        part = lambda n: nearest(F.get(gaps, n))
        once = F.concat_ws("", part(i - 1), F.get(hits, i - 1), part(i))
        return (F.when(part(i).rlike("[A-Za-z]"), part(i)).when(part(i - 1).rlike("[A-Za-z]"), once)
                .otherwise(F.concat_ws("", part(i - 2), F.get(hits, i - 2), once)))

    def in_word(word: Column, at: Column, all_words: Column) -> Column:
        ahead = F.concat_ws(" ", F.transform(
            F.slice(all_words, F.greatest(at - 2, F.lit(1)), F.least(at, F.lit(3))), nearest))
        parts = F.struct(F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)).alias("hits"),
                         F.split(word, CANDIDATE).alias("gaps"), ahead.alias("ahead"))
        return F.flatten(F.transform(F.array(parts), lambda p: F.transform(p["hits"], lambda hit, i: F.struct(
            at.cast("long").alias("word_at"), hit.alias("candidate"),
            F.concat_ws(" ", p["ahead"], named(p["gaps"], p["hits"], i)).alias("before")))))

    listed = F.transform(F.array(words), lambda all_words: F.flatten(F.filter(F.transform(
        all_words, lambda word, i: F.when((F.length(word) >= 8) & word.rlike(CANDIDATE), in_word(word, i, all_words))),
        lambda rows: rows.isNotNull())))[0]
    return found.select(*keep, F.coalesce("source", F.lit("")).alias("path"), F.inline(listed))


def with_features(rows: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows with ``candidate, before, path``."""
    text, length = F.col("candidate"), F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    left = F.regexp_replace(F.lower(text), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    return rows.withColumns({
        "length": length.cast("double"),
        "changes": share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "rare_pairs": share("(?i)[bcdfghjklmnpqrstvwxz]{3}|[jqxz][^aeiou]"),
        "variety": F.size(F.array_distinct(F.split(text, ""))) / length,
        "covered": 1 - F.length(left) / length,
        "trial_path": F.col("path").rlike(TRIAL_PATHS).cast("double"),
        "near_secret": F.col("before").rlike(SECRET_WORDS).cast("double"),
        "near_digest": F.col("before").rlike(DIGEST_WORDS).cast("double"),
        "assigned": F.col("before").rlike("[=:]\\s*[\"'`]?$").cast("double"),
    })


def made_up_findings(spark: SparkSession, rows: int = 3000) -> DataFrame:
    """Labelled findings for training: ``candidate, before, path, label``.

    All strings are made up from hashes of row numbers; none is a real
    credential.  A third are keys near words like "token"; the others are what
    scanners wrongly report: digests, identifiers, dates, long numbers and
    placeholders.  A key in a test folder or a guide is still a key.
    """
    seed = F.col("id").cast("string")
    sha, md5 = F.sha1(seed), F.md5(seed)
    base64 = F.translate(F.base64(F.unhex(F.sha2(seed, 256))), "+/=", "")
    pick = lambda values, salt: F.get(F.array(*map(F.lit, values)),
                                      F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))).cast("int"))
    part = lambda salt: pick(DICTIONARY, salt)
    letters = F.translate(base64, "0123456789", "kQzXvJwRbT")
    short = F.concat(part("g"), F.pmod(F.xxhash64("id"), F.lit(100)).cast("string"), F.substring(letters, 1, 5))
    phrase = F.concat(part("g"), F.pmod(F.xxhash64("id"), F.lit(10)).cast("string"), part("h"))
    key = F.get(F.array(sha, md5, base64, F.concat(F.lit("ghp_"), F.substring(base64, 1, 36)),
                        F.concat(F.lit("AKIA"), F.upper(F.substring(F.base64(F.unhex(sha)), 1, 16))),
                        F.substring(letters, 1, 26), F.substring(base64, 1, 12), short, F.lower(short), phrase, phrase),
                F.pmod(F.xxhash64("id"), F.lit(11)).cast("int"))
    key = F.translate(key, "+/=", "xyz")
    uuid = F.concat_ws("-", *(F.substring(md5, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    secret_before = F.concat_ws(" ", part("a"), pick(
        ["token =", "api_key =", "secret:", "password =", "access_key =", "auth bearer", "TOKEN=", "credentials:"],
        "b"), pick(['"', "'", ""], "c"))
    digest_before = F.concat_ws(" ", part("a"), pick(
        ["commit", "revision", "sha256:", "md5", "checksum =", "uuid", "integrity", "build"], "b"))
    plain_before = F.concat_ws(" ", part("a"), part("b"), part("c"))
    real, trial = pick(["src1", "app/main.py", "deploy/prod.env", "web", ""], "p"), pick(
        ["tests/data.py", "examples/run.sh", "fixtures/a.json", "docs/intro.md"], "p")
    name = F.concat_ws("_", part("d"), part("e"), part("f"), F.pmod("id", F.lit(1000)).cast("string"))
    number = F.translate(F.substring(sha, 1, 16), "abcdef", "012345")
    filler = F.concat(pick(["your_api_key_", "my-secret-", "example_token_", "changeme"], "x"),
                      F.repeat(pick(["x", "0", "1234"], "y"), 3), F.lit("1"))
    day = F.concat_ws("-", F.lit("2024"), F.substring(number, 1, 2), F.substring(number, 3, 2))
    surname = F.concat(pick(["Mc", "Mac", "De", "Van"], "v"), F.initcap(
        F.translate(F.substring(letters, 1, 6), "kQzXvJwRbT", "aeioualnrs")))
    camel = F.concat(part("d"), F.initcap(part("e")), F.initcap(part("f")))
    kinds = [(key, secret_before, real, 1), (key, secret_before, real, 1), (key, secret_before, real, 1),
             (F.get(F.array(sha, md5, uuid), F.pmod("id", F.lit(3)).cast("int")), digest_before, real, 0),
             (name, plain_before, real, 0), (name, secret_before, real, 0), (number, plain_before, real, 0),
             (filler, secret_before, real, 0), (filler, secret_before, trial, 0), (key, secret_before, trial, 1),
             (day, plain_before, real, 0), (surname, plain_before, real, 0), (camel, plain_before, real, 0), (camel, secret_before, real, 0)]
    options = F.array(*(F.struct(c.alias("candidate"), b.alias("before"), p.alias("path"),
                                 F.lit(float(y)).alias("label")) for c, b, p, y in kinds))
    chosen = F.get(options, F.pmod(F.xxhash64("id", F.lit("kind")), F.lit(len(kinds))).cast("int"))
    return (spark.range(0, rows, 1, 4).select(chosen.alias("row")).select("row.*")
            .where(F.length("candidate") >= 8))


def train_secret_model(findings: DataFrame, trees: int = 30, depth: int = 7) -> PipelineModel:
    """Fit the forest on labelled findings (``candidate, before, path, label``)."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
             RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="4")]
    return Pipeline(stages=steps).fit(with_features(findings))


def find_secrets(docs: DataFrame, model: PipelineModel, keep: tuple[str, ...] = ("doc_id",),
                 threshold: float = 0.5) -> DataFrame:
    """Every candidate of every document with the forest's judgement.

    Returns the columns ``keep``, ``word_at, candidate, probability, is_secret``.
    Null texts and texts without candidates have no rows; repeated rows are
    reported each.  A null source counts as an empty path.
    """
    rows = candidates(docs.select(F.struct(*keep).alias("kept"), "text", "source"), ["kept"])
    judged = model.transform(with_features(rows))
    return (judged.withColumn("probability", vector_to_array("probability")[1])
            .select("kept.*", "word_at", "candidate", "probability",
                    (F.col("probability") >= threshold).alias("is_secret")))


def redact_secrets(docs: DataFrame, model: PipelineModel, mark: str = "[secret]") -> DataFrame:
    """All documents with their secrets replaced by ``mark`` and ``n_chars`` set anew; other columns stay.

    Only documents with candidates are joined with their findings.
    """
    suspect = F.coalesce(F.col("text").rlike(CLUE) & F.col("text").rlike(CANDIDATE), F.lit(False))
    found = (find_secrets(docs.select(F.xxhash64("text").alias("key"), "text", "source"), model, ("key",))
             .where("is_secret").groupBy("key").agg(F.collect_set("candidate").alias("secrets")))
    longest_first = F.array_sort(F.col("secrets"), lambda a, b: F.length(b) - F.length(a))
    rows = docs.where(suspect).select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    clean = F.aggregate(longest_first, F.col("row.text"), lambda text, secret: F.replace(text, secret, F.lit(mark)))
    joined = (rows.withColumn("key", F.xxhash64("row.text")).join(found, "key", "left")
              .withColumn("clean", F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(clean)))
    redone = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return docs.where(~suspect).unionByName(
        joined.select(*(redone.get(c, F.col("row")[c]).alias(c) for c in docs.columns)))
