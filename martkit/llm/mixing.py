"""Mix a corpus to target weights per domain, with soft domain membership.

A classifier trained on labelled documents gives every document a probability
for each domain. Each document then gets a rate, the number of times it should
be used. The rates are fitted by projected gradient descent: least squares
between the expected tokens of each domain and its target, with no rate below
zero. Documents that almost surely belong to the anchor domain stay at rate 1, and
the others make up the difference. Each step needs one sum per domain over the corpus; the rates themselves
are recomputed from the short list of steps and never gathered.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import stored

VOCABULARY = 1 << 14
SURE = 0.9  # probability of the anchor domain from which a document keeps its place


def _tokens(text: Column) -> Column:
    """Lower-case words, and runs of other symbols as tokens of their own."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]++"), F.lit(0))


def train_domains(df: DataFrame, key: str, text: str, labels: DataFrame, domains: list[str], max_rows: int = 20_000) -> PipelineModel:
    """Fit the domain classifier on at most ``max_rows`` labelled documents.

    ``labels`` has (``key``, ``domain``). Which labelled rows are used depends
    on a hash of their id only. Features are the ``VOCABULARY`` most frequent
    tokens; most weights end at zero, so a text is judged by its telling words
    and not by its length. At least two domains must occur.
    """
    wanted = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")) - 1
    chosen = labels.select(F.col(key), wanted.cast("double").alias("_label")).where("_label >= 0").orderBy(F.xxhash64(key), key).limit(max_rows)
    # max_rows bounds the broadcast side.
    rows = df.select(key, text).join(F.broadcast(chosen), key).select(_tokens(F.col(f"`{text}`")).alias("_tokens"), "_label")
    # Training passes over the rows many times; cut their texts into tokens once.
    rows = stored(rows.select("_tokens", "_label"), "labelled-tokens")
    words = CountVectorizer(vocabSize=VOCABULARY, minDF=2, binary=True, inputCol="_tokens", outputCol="_features")
    classes = LogisticRegression(
        featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction",
        family="multinomial", regParam=0.001, elasticNetParam=0.9, maxIter=80,
    )
    return Pipeline(stages=[words, classes]).fit(rows)


def with_membership(df: DataFrame, text: str, model: PipelineModel, domains: list[str]) -> DataFrame:
    """``df`` with ``_tokens_n`` and ``_share``, the probability of each domain."""
    scored = model.transform(df.withColumn("_tokens", _tokens(F.col(f"`{text}`"))))
    # Exploding a single element keeps Spark from repeating the model wherever its result is used.
    scored = scored.select(*[f"`{c}`" for c in df.columns], F.size("_tokens").alias("_tokens_n"), F.explode(F.array(vector_to_array("_probability"))).alias("_found"))
    # A domain that never occurred in training has no probability of its own.
    share = F.array(*[F.coalesce(F.get("_found", F.lit(d)), F.lit(0.0)) for d in range(len(domains))])
    return scored.withColumn("_share", share).drop("_found")


def _stays(anchor: int) -> Column:
    """Whether a document almost surely belongs to the domain ``anchor``."""
    return F.get("_share", F.lit(anchor)) >= SURE


def _rate(steps: list[list[float]], anchor: int) -> Column:
    """A document's rate after these gradient steps, starting from 1."""
    if not steps:
        return F.lit(1.0)

    def pull(move: Column) -> Column:
        return F.aggregate(F.zip_with("_share", move, lambda p, m: p * m), F.lit(0.0), lambda a, b: a + b)

    moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    moved = F.aggregate(moves, F.lit(1.0), lambda rate, move: F.greatest(F.lit(0.0), rate + pull(move)))
    return F.when(_stays(anchor), 1.0).otherwise(moved)


def fit_steps(members: DataFrame, targets: list[float], anchor: int, rounds: int = 40, tolerance: float = 1e-3) -> list[list[float]]:
    """Gradient steps whose rates bring the domains' expected tokens to the target weights.

    ``members`` has (_tokens_n, _share). The total is set so that the domain
    ``anchor`` keeps the tokens it has. In the metric that counts a document
    by its tokens, and with each domain's error taken relative to its size
    in the documents whose rates move, the step length 1 is safe for any data. The steps end when they move no
    domain by more than ``tolerance`` of all tokens.
    """
    def totals(rate: Column) -> list[float]:
        sums = [F.sum(F.col("_tokens_n") * F.col("_rate") * F.get("_share", F.lit(d))) for d in range(len(targets))]
        return [x or 0.0 for x in members.withColumn("_rate", rate).agg(*sums).first()]

    size = totals(F.lit(1.0))
    free = totals(F.when(_stays(anchor), 0.0).otherwise(1.0))
    whole = sum(size)
    wanted = [t * size[anchor] / targets[anchor] for t in targets]
    steps: list[list[float]] = []
    now = size
    moved = whole
    while len(steps) < rounds and moved > tolerance * whole:
        steps.append([(b - a) / s if s else 0.0 for a, b, s in zip(now, wanted, free, strict=True)])
        before, now = now, totals(_rate(steps, anchor))
        moved = max(abs(a - b) for a, b in zip(before, now, strict=True))
    return steps


def mix_to_targets(df: DataFrame, key: str, text: str, labels: DataFrame, targets: dict[str, float], anchor: str) -> DataFrame:
    """``df`` with ``domains`` (probability per domain), ``rate`` and ``copies``.

    ``targets`` gives each domain's share of the mixed corpus's tokens, and
    ``anchor`` names the domain whose documents keep their place. ``copies``
    is the rate rounded up or down by a hash of the document, so that it
    meets the rate on average.
    A NULL text counts as empty. An empty table stays empty, and without
    labels of at least two domains every rate is 1.
    """
    domains = list(targets)
    kept = df.select(*[f"`{c}`" for c in df.columns if c not in ("domains", "rate", "copies")])
    found = labels.where(F.col("domain").isin(domains)).join(df.select(key).where(F.col(key).isNotNull()), key, "left_semi")
    if found.select("domain").distinct().count() < 2:
        return kept.select("*", F.lit(None).cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    model = train_domains(df, key, text, found, domains)
    members = stored(with_membership(kept, text, model, domains), "membership")
    steps = fit_steps(members, list(targets.values()), domains.index(anchor))
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("rate") + chance).cast("int")
    shares = F.map_from_arrays(F.array(*[F.lit(d) for d in domains]), F.col("_share"))
    return members.withColumn("rate", _rate(steps, domains.index(anchor))).select(*[f"`{c}`" for c in kept.columns], shares.alias("domains"), "rate", copies.alias("copies"))
