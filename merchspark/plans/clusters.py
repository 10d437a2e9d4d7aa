"""Groups of stores that sell alike, for assortments planned by group.

Till lines are summed to one row per store first, so the clustering works on a
table as small as the chain has stores.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.dates import trailing_months
from ..functions.measures import conform
from ..operators.sales import qualified_sales
from ..sources.staging import stage_result
from ..sources.tables import RetailTables

STARTS = 10  # clusterings from different first centres, of which the tightest counts
MORE_STARTS = 30  # further ones while a cluster is still empty


def store_mixes(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Each comparable store's units of the trailing year as shares of merchandise groups, in the order of their ids."""
    after, through = trailing_months(as_of)
    sold = (
        qualified_sales(t, after + timedelta(days=1), through, 40, rules.scope)
        .where("qty_sold > 0")
        .groupBy("store_id", "grp_dept_id")
        .agg(F.sum("qty_sold").alias("units"))
    )
    groups = sold.agg(F.sort_array(F.collect_set("grp_dept_id")).alias("groups"))
    by_store = sold.groupBy("store_id").agg(
        F.map_from_entries(F.collect_list(F.struct("grp_dept_id", "units"))).alias("by_group"), F.sum("units").alias("all_units")
    )
    share = F.transform("groups", lambda group: F.coalesce(F.try_element_at("by_group", group), F.lit(0)) / F.col("all_units"))
    return by_store.crossJoin(F.broadcast(groups)).select("store_id", share.cast("array<double>").alias("mix"))  # one row


def store_clusters(t: RetailTables, as_of: date = DEFAULT_AS_OF, k: int = 6, rules: Rules = RULES) -> DataFrame:
    """Stores in ``k`` groups by what they sell, with each store's distance from the mean mix of its group.

    There are fewer groups only if the stores have fewer different mixes.
    """
    mixes = stage_result(store_mixes(t, as_of, rules).select("store_id", array_to_vector("mix").alias("features")), "store_mixes")
    wanted = min(k, mixes.select(vector_to_array("features")).distinct().count())
    if wanted < 2:
        found = mixes.withColumn("prediction", F.lit(0))
    else:
        found = _tightest(mixes, wanted)
    centres = found.groupBy("prediction").agg(Summarizer.mean(F.col("features")).alias("centre"))
    gaps = F.zip_with(vector_to_array("features"), vector_to_array("centre"), lambda a, b: (a - b) * (a - b))
    placed = found.join(centres, "prediction").select(
        "store_id",
        (F.col("prediction") + 1).alias("cluster"),
        F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)).alias("distance"),
    )
    return conform(placed, "store_id bigint, cluster int, distance double")


def _tightest(mixes: DataFrame, k: int) -> DataFrame:
    """The clustering with the fewest empty clusters, and of these the one with the smallest squared distances."""
    best, rank = None, None
    for seed in range(1, STARTS + MORE_STARTS + 1):
        model = KMeans(k=k, seed=seed, initSteps=5, maxIter=200, tol=1e-9).fit(mixes)
        empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        if rank is None or (empty, model.summary.trainingCost) < rank:
            best, rank = model, (empty, model.summary.trainingCost)
        if seed >= STARTS and not rank[0]:
            break
    return best.transform(mixes)
