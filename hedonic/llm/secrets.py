"""Find leaked credentials in texts, with a random forest that removes false positives.

Any long run of key-like characters with a digit in it is a candidate, and so is any value that is assigned to a
credential's name or stands as the password in a URL, whatever its length and signs.  The forest judges each by its shape
and by the words around it.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .graph import saved
from .skew import join_groups

CANDIDATE = r"[A-Za-z0-9][A-Za-z0-9+/_\-]{14,}[A-Za-z0-9]={0,2}"
#: Labelled findings of each kind that the forest is trained on at most.
TRAINING_ROWS = 20_000
MASK = "[SECRET]"

#: Names that credentials are given to.
CREDENTIAL_NAMES = (r"token|secret|passw|passphrase|pwd|api_?-?key|access_?-?key|private_?-?key|auth(?!ors?\b|orit)|bearer|"
                    "credential")
#: Names of harmless values of the same shape.
HARMLESS_NAMES = "commit|revision|sha1|sha256|md5|digest|checksum|hash|uuid|guid|isbn|serial|order|invoice|card|phone|version"
#: Dictionary of words that identifiers, file names and placeholders are made of.
DICTIONARY = ("account|address|admin|banner|build|button|change|channel|class|client|config|content|count|create|data|date|"
              "default|demo|display|document|dummy|email|error|event|example|fake|field|file|filter|first|folder|form|group|"
              "guide|handler|header|image|index|info|item|label|last|layout|list|local|login|main|manager|menu|message|model|"
              "module|name|number|object|order|package|page|panel|param|path|placeholder|product|query|release|report|"
              "request|resource|response|result|sample|screen|search|section|server|service|session|setting|source|start|"
              "status|string|style|system|table|target|template|test|text|time|title|type|update|upload|user|value|version|"
              "view|widget|window|your")
#: Parts of paths under which credentials are mostly made up.
HARMLESS_PATHS = "test|spec|example|sample|fixture|mock|doc|lock|vendor"

#: What stands between a name and its value: an assignment, also after a type, or the end of a tag.
ASSIGNMENT = r"[\\\"'`\])]*+\s*+(?::\s*+[\w.\[\]|]++\s++=|[:=]{1,3}>?|>)\s*+(?:(?i:bearer|basic)\s++)?+"
#: Where a value without quotes ends: before the next assignment, a closing tag, or closing signs at the end of the word.
VALUE_END = r"[,;&]\s*+[\"']?[\w .\-]{1,40}[\"']?[=:]|</|[.,;)\]}>\"'`]{0,4}(?:\s|$)"
QUOTED = "|".join(rf"{q}(?:[^{q}\\\n]|\\.)++{q}" for q in "\"'`")
#: Patterns of given credentials; each ends with its only group, the value.
GIVEN = [rf"(?i:{CREDENTIAL_NAMES})[\w.\-]{{0,200}}+{ASSIGNMENT}({QUOTED}|(?:(?!{VALUE_END})\S)++)",
         r"://[^\s/:@]*+:([^\s/]+)(?=@)"]
FEATURES = ["length", "runs", "distinct", "digits", "upper", "hex", "covered", "named", "harmless", "quoted", "assigned", "path"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """All candidates with their surroundings: (id, path, before, word, after, candidate, place, cover), one row per occurrence.

    ``word`` is the candidate's whole word with quotes and signs, ``before`` the two words ahead of it, ``after`` the next.
    To mask the candidate, ``place`` is to be replaced by ``cover`` in the text.
    """
    texts = docs.select(F.col(id_col).alias("id"), _path(path_col).alias("path"), F.col(text_col).alias("text"))
    return _with_candidates(texts, "text").select("id", "path", F.inline("_found"))


def _path(path_col: str | None) -> Column:
    return F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")


def _with_candidates(texts: DataFrame, text_col: str) -> DataFrame:
    """``texts`` with the candidates of each row as an array of structs, ``_found``."""
    text = F.coalesce(text_col, F.lit(""))
    given = [text.rlike(pattern) for pattern in GIVEN]
    steps = texts.select("*", F.split(text, r"\s+").alias("_words"), *(has.alias(f"_given{n}") for n, has in enumerate(given)))
    none = F.array().cast("array<string>")
    parts = [(f"_{name}{n}", F.when(F.col(f"_given{n}"), part).otherwise(none)) for n, pattern in enumerate(GIVEN) for name, part in (
        ("between", F.split(text, pattern, -1)), ("hits", F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
        ("values", F.regexp_extract_all(text, F.lit(pattern), F.lit(1))))]
    steps = steps.select("*", *(part.alias(name) for name, part in parts))
    steps = steps.select("*", *(_surroundings(n).alias(f"_near{n}") for n in range(len(GIVEN))))
    return steps.select(*texts.columns, F.concat(_long_runs(), *(_given_values(n) for n in range(len(GIVEN)))).alias("_found"))


def _at(array: str | Column, place: Column | int) -> Column:
    return F.coalesce(F.get(array, F.lit(place) if isinstance(place, int) else place), F.lit(""))


def _long_runs() -> Column:
    """The candidates among ``_words`` that are long runs of key-like characters."""
    def runs(at: Column) -> Column:
        found = F.filter(F.regexp_extract_all(_at("_words", at), F.lit(CANDIDATE), F.lit(0)), lambda run: run.rlike("[0-9]"))
        return F.transform(found, lambda run: F.struct(
            F.concat_ws(" ", _at("_words", at - 2), _at("_words", at - 1)).alias("before"), _at("_words", at).alias("word"),
            _at("_words", at + 1).alias("after"), run.alias("candidate"), run.alias("place"), F.lit(MASK).alias("cover")))

    places = F.array_compact(F.transform("_words", lambda w, i: F.when((F.length(w) >= 16) & w.rlike("[0-9]"), i)))
    return F.flatten(F.transform(places, runs))


def _surroundings(n: int) -> Column:
    """Each value that the n-th pattern finds, with the text that leads to it and the words on both sides."""
    def near(hit: Column, i: Column) -> Column:
        value = _at(f"_values{n}", i)
        lead = F.left(hit, F.length(hit) - F.length(value))
        return F.struct(value.alias("value"), lead.alias("lead"),
                        F.split(F.concat(_at(f"_hits{n}", i - 1), _at(f"_between{n}", i), lead), r"\s+").alias("ahead"),
                        F.split(F.concat(_at(f"_between{n}", i + 1), _at(f"_hits{n}", i + 1)), r"\s+").alias("behind"),
                        F.left(_at(f"_between{n}", i + 1), F.lit(1)).alias("end"),
                        F.when(value.rlike(f"(?s)^(?:{QUOTED})$"), F.substr(value, F.lit(2), F.length(value) - 2)).otherwise(value).alias("bare"))
    return F.transform(f"_hits{n}", near)


def _given_values(n: int) -> Column:
    """The candidates that the n-th pattern finds, without those that are long runs as a whole.

    A value that could be a common word or number is masked only where it is given, others wherever they stand.
    """
    def candidate(s: Column) -> Column:
        last, value, bare = F.size(s["ahead"]) - 1, s["value"], s["bare"]
        distinctive = (F.length(bare) >= 8) & bare.rlike("[A-Za-z]") & bare.rlike("[^A-Za-z]")
        return F.struct(F.concat_ws(" ", _at(s["ahead"], last - 2), _at(s["ahead"], last - 1)).alias("before"),
                        F.concat(_at(s["ahead"], last), value, _at(s["behind"], 0)).alias("word"), _at(s["behind"], 1).alias("after"),
                        bare.alias("candidate"), F.when(distinctive, bare).otherwise(F.concat(s["lead"], value, s["end"])).alias("place"),
                        F.when(distinctive, F.lit(MASK)).otherwise(F.concat(s["lead"], F.replace(value, bare, F.lit(MASK)), s["end"])).alias("cover"))
    others = F.filter(f"_near{n}", lambda s: ~(s["bare"].rlike(f"^{CANDIDATE}$") & s["bare"].rlike("[0-9]")))
    return F.transform(others, candidate)


def _numbers(value: Column, before: Column, word: Column, after: Column, path: Column) -> dict[str, Column]:
    """The numbers that the forest judges a candidate by."""
    size = F.length(value)
    behind = F.length(F.split_part(word, value, F.lit(-1)))
    ahead = F.concat_ws(" ", before, F.left(word, F.length(word) - behind - size))

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, ""))

    numbers = {
        "length": size,
        "runs": F.length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")) / size,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(64)),
        "digits": 1 - without("[0-9]") / size,
        "upper": 1 - without("[A-Z]") / size,
        "hex": value.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "covered": 1 - without(f"(?i){DICTIONARY}") / size,
        "named": ahead.rlike(rf"(?i){CREDENTIAL_NAMES}|://[^\s/:@]*:$"),
        "harmless": F.concat_ws(" ", ahead, after).rlike(f"(?i){HARMLESS_NAMES}"),
        "quoted": word.rlike("[\"'`]"),
        "assigned": ahead.rlike("[=:]"),
        "path": F.coalesce(path.rlike(f"(?i){HARMLESS_PATHS}"), F.lit(False)),
    }
    return {name: number.cast("double") for name, number in numbers.items()}


def with_features(found: DataFrame) -> DataFrame:
    """Add the numbers that the forest judges by, each a double named as in FEATURES."""
    return found.withColumns(_numbers(*(F.col(c) for c in ("candidate", "before", "word", "after", "path"))))


#: Findings that need no model: values of mixed letters and digits that are given as a credential are one, unless they are
#: very short; plain numbers, values made of dictionary words and those named as something harmless aren't.
CLEAR_CASES = ("case when {c}digits = 1 or {c}covered > 0.4 or ({c}harmless = 1 and {c}named = 0) then 0d "
               "when {c}named = 1 and {c}assigned = 1 and {c}harmless = 0 and {c}path = 0 and {c}runs > 0.2 and {c}covered < 0.2 "
               "and {c}digits > 0 and {c}length >= 6 then 1d end")


def label_findings(featured: DataFrame) -> DataFrame:
    """Label the findings to train on: ``label`` 1 for a credential, 0 for none, null if unclear.

    What is clear in one place holds for the same value everywhere: a value that some text gives as a credential is one
    where it stands without a name as well.  The forest sees only the one place, so it must learn how credentials look.
    """
    clear = featured.withColumn("label", F.expr(CLEAR_CASES.format(c="")))
    values = clear.groupBy("candidate").agg(F.count("*").alias("occurrences"), F.max("label").alias("known"))
    return join_groups(clear.drop("label"), saved(values, "known-values"), "candidate", "occurrences").withColumnRenamed("known", "label")


def train_forest(labelled: DataFrame, seed: int = 0):
    """Fit the forest on up to TRAINING_ROWS findings of each label; None if only one label occurs."""
    rows = [labelled.where(F.col("label") == label).select("label", *FEATURES)
            .orderBy(F.xxhash64(*FEATURES), *FEATURES).limit(TRAINING_ROWS) for label in (0, 1)]
    if any(part.isEmpty() for part in rows):
        return None
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows[0].unionAll(rows[1]))
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=seed, featureSubsetStrategy="4").fit(data)


def vote(forest, spark: SparkSession, c: str = "") -> str:
    """The forest's probability of a credential as a SQL expression over FEATURES, each with the prefix ``c``.

    As an expression it can judge the candidates of a text inside the text's own row.  Without a forest the clear cases
    decide.
    """
    if forest is None:
        return f"coalesce({CLEAR_CASES.format(c=c)}, 0d)"
    path = scratch_path(spark, "secret-forest")
    forest.save(path)
    trees: dict[int, dict] = {}
    for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect():  # at most 30 x 127 nodes
        trees.setdefault(r["treeID"], {})[r["id"]] = r

    def leaf_share(nodes: dict, at: int) -> str:
        node = nodes[at]
        if node["leftChild"] < 0:
            return f"{node['impurityStats'][1] / sum(node['impurityStats'])!r}d"
        feature, threshold = FEATURES[node["split"]["featureIndex"]], node["split"]["leftCategoriesOrThreshold"][0]
        return f"if({c}{feature} <= {threshold!r}d, {leaf_share(nodes, node['leftChild'])}, {leaf_share(nodes, node['rightChild'])})"

    return f"({' + '.join(leaf_share(nodes, 0) for nodes in trees.values())}) / {len(trees)}"


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None,
                 labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """List every candidate in the texts and whether the forest takes it for a credential.

    ``labelled`` are findings with the columns of find_candidates() and a ``label`` of 1 or 0, such as earlier scans that
    people have reviewed; without them the forest learns from this scan's clear cases.  Returns id_col, candidate, before,
    after, probability and is_secret, one row per occurrence.  Null and empty texts have no findings; repeated rows are
    scanned each; a null id is kept.  Other columns are not read.
    """
    found = saved(with_features(find_candidates(docs, id_col, text_col, path_col)), "findings")
    forest = train_forest(with_features(labelled) if labelled is not None else saved(label_findings(found), "labelled-findings"))
    return found.withColumn("probability", F.expr(vote(forest, docs.sparkSession))).select(
        F.col("id").alias(id_col), "candidate", "before", "after", "probability", (F.col("probability") >= threshold).alias("is_secret"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """``docs`` with every credential in its text replaced by MASK; all rows and columns stay.

    The forest learns from the candidates of all texts; then each text is searched again and masked within its row, so no
    text is shuffled.  Null texts stay null.
    """
    found = saved(with_features(find_candidates(docs, id_col, text_col, path_col)), "findings")
    probability = vote(train_forest(saved(label_findings(found), "labelled-findings")), docs.sparkSession, "c.")
    texts = _with_candidates(docs.withColumn("_path", _path(path_col)), text_col)
    judged = F.transform("_found", lambda s: F.struct(F.length(s["place"]).alias("size"), s["place"].alias("place"), s["cover"].alias("cover"), *(
        number.alias(name) for name, number in _numbers(s["candidate"], s["before"], s["word"], s["after"], F.col("_path")).items())))
    # The longest places come first, so that none is broken up by a shorter one inside it.
    secrets = F.sort_array(F.expr(f"filter(_judged, c -> {probability} >= 0.5)"), asc=False)
    masked = F.aggregate(secrets, F.col(text_col), lambda text, s: F.replace(text, s["place"], s["cover"]))
    return (texts.withColumn("_judged", judged)
            .withColumn(text_col, F.when(F.size("_found") > 0, masked).otherwise(F.col(text_col))).select(docs.columns))
