"""Energy and explained variance of the components, used to choose the model's rank.

The unpartitioned windows here run over one row per component, so a setting bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    explode,
    lit,
    try_divide,
    var_pop,
    when,
)

from maltlens.operators.factorization import truncated_svd
from maltlens.operators.matrix import Matrix
from maltlens.plans.latent.model import LatentModel, build_spectrum_df, cap_rank
from maltlens.plans.text.corpus import Corpus

# A 2% residual on a squared singular value keeps the error in the value itself within 1%.
_ESTIMATE_TOLERANCE = 0.02


def _cumulative_sum(value: Column) -> Column:
    return F.sum(value).over(Window.orderBy("component"))


def _with_cumulative_energy(spectrum: DataFrame) -> DataFrame:
    return spectrum.withColumn("energy", _cumulative_sum(col("sigma") * col("sigma")))


def total_energy(matrix: Matrix) -> float:
    """Return the sum of the squared entries (the squared Frobenius norm)."""
    return matrix.cells().agg(F.sum(col("value") * col("value"))).first()[0] or 0.0


def compute_total_variance(matrix: Matrix, num_rows: int) -> float:
    """Sum the population variances of the columns, treating missing entries as zeros."""
    density = count("*") / max(num_rows, 1)
    mean = avg("value")
    variance = density * (var_pop("value") + (1 - density) * mean * mean)
    column_variances = matrix.cells().groupBy("index").agg(variance.alias("variance"))
    return column_variances.agg(F.sum("variance")).first()[0] or 0.0


def compute_energy_curve(model: LatentModel) -> DataFrame:
    """Return each `sigma` with the cumulative `energy` and its share of retained and total energy."""
    curve = _with_cumulative_energy(
        build_spectrum_df(model.corpus.stages.spark, model.factors.sigma)
    )
    return curve.withColumns(
        {
            "kept_share": col("energy") / F.max("energy").over(Window.partitionBy()),
            "matrix_share": try_divide(
                "energy", lit(total_energy(model.corpus.matrix))
            ),
        }
    )


def find_rank_for_energy(model: LatentModel, energy_ratio: float = 0.9) -> DataFrame:
    """Find the smallest rank that reaches `energy_ratio` of the retained and of the total energy.

    `components_needed` is null if all retained components together do not reach the threshold.
    """
    curve = _with_cumulative_energy(
        build_spectrum_df(model.corpus.stages.spark, model.factors.sigma)
    )
    totals = create_map(
        lit("kept"),
        lit(float(model.factors.sigma @ model.factors.sigma)),
        lit("matrix"),
        lit(total_energy(model.corpus.matrix)),
    )
    meets_threshold = col("energy") >= energy_ratio * col("total")
    return (
        curve.select("component", "energy", explode(totals).alias("basis", "total"))
        .groupBy("basis")
        .agg(
            count("*").cast("int").alias("components_kept"),
            F.min(when(meets_threshold, col("component") + 1)).alias(
                "components_needed"
            ),
            F.max("total").alias("total_energy"),
        )
    )


def compute_variance_ratios(projection: Matrix, corpus: Corpus) -> DataFrame:
    """Return each projected `component` with its `variance` and `ratio` to the total variance."""
    cells = projection.cells("beer_id", "component", "value")
    variances = cells.groupBy("component").agg(var_pop("value").alias("variance"))
    total_variance = compute_total_variance(corpus.matrix, corpus.beer_count)
    return variances.withColumn("ratio", try_divide("variance", lit(total_variance)))


def compute_explained_variance(model: LatentModel) -> DataFrame:
    """Apply `compute_variance_ratios` to the scaled components and add a `cumulative_ratio`.

    The matrix isn't centred, so the ratios are not necessarily in descending order.
    """
    projection = model.factors.project(model.corpus.matrix, scaled=True)
    cumulative_ratio = _cumulative_sum(col("ratio"))
    capped_ratio = when(cumulative_ratio > 1, 1.0).otherwise(cumulative_ratio)
    return compute_variance_ratios(projection, model.corpus).withColumn(
        "cumulative_ratio", capped_ratio
    )


def estimate_spectrum(corpus: Corpus, num_components: int = 14) -> DataFrame:
    """Estimate the leading singular values to about 1% using a few products with a random block.

    This is randomized block Krylov iteration (Musco and Musco 2015). Its cost is linear in the
    number of nonzero weights, and it does not compute a Gram matrix.
    """
    rank = cap_rank(num_components, corpus.beer_count)
    factors = truncated_svd(
        corpus.matrix,
        corpus.beer_count,
        rank,
        tolerance=_ESTIMATE_TOLERANCE,
        widest_gram=0,
    )
    # Single precision is enough for an estimate and masks nondeterminism from task summation order.
    sigma = factors.sigma.astype("float32").astype("float64")
    return _with_cumulative_energy(build_spectrum_df(corpus.stages.spark, sigma))
