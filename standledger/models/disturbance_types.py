"""Disturbance type classification from carbon fluxes.

Each type transfers fixed proportions between specific pools, so an event's fluxes identify its
type. The classifier suggests a type for events whose record is missing or invalid.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, Normalizer, StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standledger.functions.columns import aggregate, select_columns
from standledger.operators import dimensions as dims
from standledger.session import run_concurrently
from standledger.sources.files import scratch_folder
from standledger.sources.runs import StarRun
from standledger.sources.store import TableStore

log = logging.getLogger(__name__)

_SPLIT_EXPR = """CASE WHEN disturbance_code IS NULL THEN 'unlabelled'
                WHEN pmod(disturbancedimid, 5) = 0 THEN 'test' ELSE 'train' END"""
_EVENT_COLUMNS = ["disturbancedimid", "role", "disturbance_code"]

#: Number of feature hashing buckets for pool inflows and outflows.
_NUM_FEATURES = 4096


def build_event_features(run: StarRun) -> DataFrame:
    """Build a sparse feature vector, ``sizes``, of pool inflows and outflows for each event.

    Values are square roots of tonnes, which gives small but informative transfers more weight.
    Labelled events whose ID is divisible by five are assigned to the test split in ``role``.
    """
    fluxes_df = run["fluxes"].where("disturbancedimid IS NOT NULL")
    endpoints_df = fluxes_df.selectExpr(
        "*", "posexplode(array(poolsrcdimid, pooldstdimid)) AS (side, pool)"
    )
    flagged_df = endpoints_df.join(
        dims.dimension(run, "pooldimension", "pool", _known="true"), "pool", "left"
    )
    hashed_df = select_columns(
        flagged_df,
        ["disturbancedimid"],
        feature=f"pmod(hash(side, pool), {_NUM_FEATURES})",
        tonnes="if(_known, coalesce(abs(fluxvalue), 0), 0)",
    )
    features_df = aggregate(
        hashed_df, ["disturbancedimid", "feature"], size="sqrt(sum(tonnes))"
    )
    flows_df = aggregate(
        features_df,
        ["disturbancedimid"],
        flows="array_sort(collect_list((feature, size)))",
    )
    events_df = flows_df.join(dims.get_event_causes(run), "disturbancedimid", "left")
    vector = _to_sparse_vector(F.col("flows.feature"), F.col("flows.size"))
    return events_df.withColumn("role", F.expr(_SPLIT_EXPR)).select(
        *_EVENT_COLUMNS, vector.alias("sizes")
    )


def fit_type_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts the disturbance code from normalised ``sizes``."""
    label_indexer = StringIndexer(
        inputCol="disturbance_code", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        Normalizer(inputCol="sizes", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.003, maxIter=20),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_code",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def suggest_types(run: StarRun, output_path: str) -> TableStore:
    """Fit the classifier on the training split and store ``predictions`` for all events.

    The store's metadata records the path of the saved ``model`` and its ``test_accuracy``.
    """
    store = TableStore(run.spark, output_path)
    version = store.new_version()
    with scratch_folder(run.spark, "types") as scratch:
        events_df = scratch.keep("events", build_event_features(run))
        train_df = events_df.where("role = 'train'")
        if train_df.isEmpty():
            return store.replace(
                {
                    "predictions": select_columns(
                        events_df, _EVENT_COLUMNS, predicted_code="int(NULL)"
                    )
                }
            )
        model = fit_type_model(train_df)
        predictions_df = select_columns(
            model.transform(events_df),
            _EVENT_COLUMNS,
            predicted_code="int(predicted_code)",
        )
        write_tasks = {
            "tables": lambda: store.write(version, {"predictions": predictions_df}),
            "model": lambda: model.save(f"{version}/model"),
        }
        tables = run_concurrently(run.spark, write_tasks)["tables"]

    test_df = store.read_table(tables["predictions"], [version.name]).where(
        "role = 'test'"
    )
    metrics = test_df.selectExpr(
        "avg(int(predicted_code = disturbance_code)) AS test_accuracy",
        "count(*) AS test_events",
    ).first()
    log.info("the type model's accuracy is %s on %d test events", *metrics)
    store.commit(tables, {"model": f"{version}/model", **metrics.asDict()})
    return store


def _to_sparse_vector(indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark has no function to construct one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(_NUM_FEATURES),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(column.alias(name) for name, column in fields.items()))
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
