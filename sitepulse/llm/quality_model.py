"""A quality score from a sparse ensemble of rules.

Shallow trees are fitted on statistics of labelled texts.  Every path from a root is a rule, a
conjunction of comparisons; a lasso logistic regression over the rules keeps few of them.
The score of a text is then one Spark expression over its statistics.

Only a bounded sample of labelled documents is fitted on; every document is scored.  Null texts
count as empty and are scored too.  If the labels hold one class only, or none, all texts get
that class's share (0.5 without labels).  All columns of the input are kept; ``score`` replaces
a column of this name.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.groups import staged
from sitepulse.llm.words import whole, words

SAMPLE, TREES, DEPTH, PENALTY = 20_000, 20, 3, 0.002


def statistics(docs: DataFrame, text: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with statistics of each text, and their names."""
    body = whole(text)
    found = docs.withColumn("__words", words(body))
    size, chars = F.greatest(F.size("__words"), F.lit(1)), F.greatest(F.length(body), F.lit(1))

    def share(other: str) -> Column:
        return F.length(F.regexp_replace(body, other, "")) / chars

    columns = {
        "__length": F.log1p(F.size("__words").cast("double")),
        "__word": F.length(body) / size,
        "__new": F.size(F.array_distinct("__words")) / size,
        "__marks": share(r"[^#*$%&|<>!=_{}\[\]\\^~]+"),
        "__capitals": share(r"[^A-Z]+"),
        "__digits": share(r"[^0-9]+"),
        "__lines": (F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit("")))) / size,
    }
    return found.withColumns(columns).drop("__words"), list(columns)


def rules_of(forest, names: list[str]) -> list[str]:
    """The paths of all trees as SQL conditions, each once."""
    rules: dict[str, None] = {}

    def walk(node, path: list[str]) -> None:
        if path:
            rules[" and ".join(sorted(set(path)))] = None
        if node.subtreeDepth():
            test = f"{names[node.split().featureIndex()]} {{}} {node.split().threshold()!r}D"
            walk(node.leftChild(), [*path, test.format("<=")])
            walk(node.rightChild(), [*path, test.format(">")])

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), [])
    return list(rules)


def fit(labelled: DataFrame, names: list[str]) -> Column:
    """The score as an expression over the statistics ``names``; ``labelled`` has them and ``label``."""
    classes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(classes) < 2:
        return F.lit(float(next(iter(classes), 0.5)))
    features = labelled.withColumn("features", array_to_vector(F.array(*names)))
    rules = rules_of(RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, subsamplingRate=0.7).fit(features), names)
    held = labelled.select("label", array_to_vector(F.array(*(F.expr(r).cast("double") for r in rules))).alias("features"))
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60).fit(staged(held, "rules"))
    terms = [F.expr(r).cast("double") * float(w) for r, w in zip(rules, model.coefficients) if w]
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``score``, the estimated chance of label 1.

    ``labels`` has the key and ``label`` (0 or 1); ``sample`` of them at most are used, by a hash of the key.
    """
    known = labels.where(F.col(key).isNotNull() & F.col("label").isin(0, 1)).groupBy(key).agg(F.max("label").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64(key), key).limit(sample)
    known = docs.sparkSession.createDataFrame(known.collect(), known.schema)  # bounded by ``sample``
    texts, names = statistics(docs.select(key, text).join(F.broadcast(known), key), text)
    chance = fit(staged(texts.select("label", *names), "labelled"), names)
    scored, names = statistics(docs.drop("score") if text != "score" else docs, text)
    return scored.withColumn("score", chance).drop(*names)
