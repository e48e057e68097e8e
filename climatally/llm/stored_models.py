"""Save and load fitted models, so that later data is processed with exactly the same model.

Toxicity scores of two crawls can be compared, and their whitened embeddings searched together, only
if the same model produced them. A model is stored as a Parquet table of weights, with its remaining
parameters in the table's metadata (`notes`), and round-trips bit for bit. Saving atomically
replaces the previous model. Loading collects no more than the model itself, whose size is bounded
during fitting. Models with no weights or components are stored like any other.
"""

from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from climatally.llm.toxicity import ToxicityModel
from climatally.llm.whitening import WhiteningModel
from climatally.llm.word_grams import NGramIndex, NGramSpec
from climatally.sources.versions import VersionedTable

_TOXICITY, _WHITENING = "toxicity", "whitening"


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save one `gram, weight` row for each n-gram retained in the model."""
    rows = pa.table(
        {"gram": model.index.hashes.view(np.int64), "weight": model.weights}
    )
    _save(
        spark, path, _TOXICITY, rows, bias=model.bias, grams=asdict(model.index.grams)
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load the latest toxicity model saved at `path`."""
    rows, metadata = _load(spark, path, _TOXICITY)
    hashes = rows["gram"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    index = NGramIndex(NGramSpec(**metadata["grams"]), hashes[order])
    return ToxicityModel(index, rows["weight"].to_numpy()[order], metadata["bias"])


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save one `component, variance, direction` row for each component, numbered from 1."""
    rows = pa.table(
        {
            "component": np.arange(1, len(model.variances) + 1),
            "variance": model.variances,
            "direction": pa.array(list(model.components), pa.list_(pa.float64())),
        }
    )
    metadata = {
        "count": model.count,
        "sums": model.sums,
        "total_variance": model.total_variance,
    }
    _save(spark, path, _WHITENING, rows, **metadata)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load the latest whitening model saved at `path`."""
    rows, metadata = _load(spark, path, _WHITENING)
    rows = rows.sort_by("component")
    sums = tuple(metadata["sums"])
    flat_directions = rows["direction"].combine_chunks().flatten().to_numpy()
    components = flat_directions.reshape(len(rows), len(sums))
    variances = rows["variance"].to_numpy()
    return WhiteningModel(
        metadata["count"], sums, components, variances, metadata["total_variance"]
    )


def _save(
    spark: SparkSession, path: str, kind: str, rows: pa.Table, **figures: Any
) -> None:
    table = VersionedTable(spark, path)
    if table.version and table.notes.get("model") != kind:
        raise ValueError(f"{path} holds something else than a {kind} model")
    table.replace(spark.createDataFrame(rows).coalesce(1), model=kind, figures=figures)


def _load(spark: SparkSession, path: str, kind: str) -> tuple[pa.Table, dict[str, Any]]:
    table = VersionedTable(spark, path)
    if table.notes.get("model") != kind:
        raise ValueError(f"no {kind} model has been saved at {path}")
    return table.read().toArrow(), table.notes["figures"]
