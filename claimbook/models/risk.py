"""Risk profiles: k-means on the size and coefficient of variation of quarterly expenses."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.money import safe_divide
from claimbook.workspace import checkpointed

PROFILES = 4
_FEATURES = ("log_size", "variation")
# Above this fraction of unexplained variance, assume poor initialisation and try the next seed.
_ACCEPTABLE_RESIDUE = 0.4
_SEEDS = (1, 2, 3)

Centres = Sequence[Sequence[float]]


def assign_risk_profiles(
    statistics: DataFrame, num_profiles: int = PROFILES
) -> DataFrame:
    """Assign each insurer with expenses a ``profile``, numbered from 1 by ascending size."""
    insurers = statistics.filter(F.col("media_trimestral") > 0).select(
        "id",
        "razao_social",
        "uf",
        F.ln("media_trimestral").alias("log_size"),
        safe_divide(F.col("desvio_padrao"), F.col("media_trimestral")).alias(
            "variation"
        ),
    )
    points = checkpointed(_standardise_features(insurers))
    centres = _fit_centres(points, num_profiles)
    mean_log_sizes = _mean_log_size_by_cluster(points, centres)
    # k-means can leave a cluster empty. Reseed it with the point farthest from its nearest centre.
    while mean_log_sizes and len(mean_log_sizes) < num_profiles:
        farthest = points.agg(
            F.max(F.struct(_nearest_centre(centres)["distance"], "point"))
        ).first()[0]
        if farthest[0] == 0:
            break
        centres = [*(centres[cluster] for cluster in mean_log_sizes), farthest["point"]]
        mean_log_sizes = _mean_log_size_by_cluster(points, centres)

    sorted_clusters = F.lit(sorted(mean_log_sizes, key=mean_log_sizes.get)).cast(
        "array<int>"
    )
    profile = F.array_position(
        sorted_clusters, _nearest_centre(centres)["cluster"]
    ).cast("int")
    return points.select(*insurers.columns, profile.alias("profile"))


def _standardise_features(insurers: DataFrame) -> DataFrame:
    """Add ``point``, the features scaled to mean 0 and variance 1. Constant features become 0."""

    def summarise_feature(name: str) -> Column:
        return F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))

    feature_stats = insurers.agg(*map(summarise_feature, _FEATURES)).first()
    scaled_features = [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(_FEATURES, feature_stats)
    ]
    return insurers.withColumn("point", F.array(*scaled_features))


def _fit_centres(points: DataFrame, num_profiles: int) -> Centres:
    origin = [[0.0] * len(_FEATURES)]
    total_sum_of_squares = points.agg(
        F.sum(_nearest_centre(origin)["distance"])
    ).first()[0]
    if not total_sum_of_squares or num_profiles == 1:
        return origin
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    fits = []
    for seed in _SEEDS:
        model = KMeans(k=num_profiles, seed=seed, tol=5e-3, maxIter=100).fit(vectors)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        fits.append((model.summary.trainingCost, centres))
        if model.summary.trainingCost <= _ACCEPTABLE_RESIDUE * total_sum_of_squares:
            break
    return min(fits)[1]


def _nearest_centre(centres: Centres) -> Column:
    """Return the squared ``distance`` and ``cluster`` index of the centre nearest to ``point``."""

    def build_distance_struct(cluster: int, centre: Sequence[float]) -> Column:
        distance = sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centre)
        )
        return F.struct(distance.alias("distance"), F.lit(cluster).alias("cluster"))

    return F.array_min(
        F.array(*(build_distance_struct(*pair) for pair in enumerate(centres)))
    )


def _mean_log_size_by_cluster(points: DataFrame, centres: Centres) -> dict[int, float]:
    """Return the mean ``log_size`` of each non-empty cluster."""
    cluster_means = points.groupBy(_nearest_centre(centres)["cluster"]).agg(
        F.avg("log_size")
    )
    return dict(sorted(cluster_means.collect()))
