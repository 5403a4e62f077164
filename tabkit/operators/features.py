"""Feature preparation: label index, feature vectors, scaling, splits and folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.functions import col, hash_bucket, is_numeric


def label_order(df: DataFrame, class_col: str) -> list[str]:
    """Classes by descending frequency, ties alphabetical; the first one gets label 0.0.

    So the rarer class is the positive one. The result is as small as the
    number of classes.
    """
    counts = df.where(col(class_col).isNotNull()).groupBy(col(class_col).alias("c")).count()
    return [r["c"] for r in counts.orderBy(F.desc("count"), F.asc("c")).collect()]


def index_labels(df: DataFrame, class_col: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Per class present: ``(class, label, n)``; labels by frequency unless pinned by ``labels``."""
    order = list(labels) if labels is not None else label_order(df, class_col)
    mapping = F.create_map(*[x for i, c in enumerate(order) for x in (F.lit(c), F.lit(float(i)))])
    return (
        df.groupBy(col(class_col))
        .count()
        .select(col(class_col), mapping[col(class_col)].alias("label"), F.col("count").alias("n"))
    )


def label_column(class_col: str, labels: Sequence[str]):
    """A native expression giving ``float(i)`` for ``labels[i]``."""
    mapping = F.create_map(*[x for i, c in enumerate(labels) for x in (F.lit(c), F.lit(float(i)))])
    return mapping[col(class_col)]


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Every column except ``exclude``, in schema order; non-numeric columns are refused."""
    skip = set(exclude)
    names = [f.name for f in df.schema.fields if f.name not in skip]
    bad = [f"{f.name} ({f.dataType.simpleString()})" for f in df.schema.fields if f.name in names and not is_numeric(f.dataType)]
    if bad:
        raise ValueError("features must be numeric; not numeric: " + ", ".join(bad))
    return names


def feature_array(cols: Sequence[str]):
    """The columns as ``array<double>`` (integers widened)."""
    return F.array(*[col(c).cast("double") for c in cols])


def training_frame(df: DataFrame, key: str, class_col: str, labels: Sequence[str] | None = None) -> DataFrame:
    """``(key, features array<double>, label)``: every other column is a feature, in column order."""
    order = list(labels) if labels is not None else label_order(df, class_col)
    feats = feature_columns(df, [key, class_col])
    return df.select(
        col(key), feature_array(feats).alias("features"), label_column(class_col, order).alias("label")
    )


def standardize_features(df: DataFrame, features: str = "features", with_mean: bool = True, with_std: bool = True) -> DataFrame:
    """Centre each element of an ``array<double>`` feature column and divide by its sample deviation.

    A first pass gives a rough mean per feature; a second takes the mean and
    deviation of the values shifted by it, which keeps the rounding error of
    large, tightly spread features away from the result. A feature with
    deviation 0 becomes 0. No rows give no rows.
    """
    x = col(features)
    size = df.select(F.size(x)).first()
    places = range(size[0] if size else 0)
    if not places:
        return df
    shift = [m or 0.0 for m in df.agg(*(F.avg(x[j]) for j in places)).first()]
    shifted = [x[j] - F.lit(m) for j, m in enumerate(shift)]
    found = df.agg(F.array(*map(F.avg, shifted)), F.array(*map(F.stddev_samp, shifted))).first()
    means = [m + (rest or 0.0) if with_mean else 0.0 for m, rest in zip(shift, found[0])]
    devs = [s if with_std and s is not None else 1.0 for s in found[1]]
    mean_arr, dev_arr = (F.array(*map(F.lit, v)) for v in (means, devs))
    scaled = F.transform(
        col(features),
        lambda x, j: F.when(dev_arr[j] == 0, F.lit(0.0)).otherwise((x - mean_arr[j]) / dev_arr[j]),
    )
    return df.withColumn(features, scaled)


def split_assignment(df: DataFrame, key: str, test_share: float = 0.1, seed: int = 1, salt: str = "split") -> DataFrame:
    """One row per distinct key: ``(key, bucket, split)``, test when bucket >= (1 - test_share) * 10000."""
    cut = int(round((1.0 - test_share) * 10000))
    bucket = hash_bucket(col(key), salt, seed, 10000)
    keys = df.select(col(key)).distinct()
    return keys.select(
        col(key),
        bucket.alias("bucket"),
        F.when(bucket >= cut, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def with_split(df: DataFrame, key: str, test_share: float = 0.1, seed: int = 1, salt: str = "split") -> DataFrame:
    """Add ``split`` (train/test) to every row by hashing its key; copies share a side."""
    cut = int(round((1.0 - test_share) * 10000))
    return df.withColumn(
        "split", F.when(hash_bucket(col(key), salt, seed, 10000) >= cut, F.lit("test")).otherwise(F.lit("train"))
    )


def train_test_split(df: DataFrame, key: str, test_share: float = 0.1, seed: int = 1) -> list[DataFrame]:
    """Disjoint, exhaustive ``[train, test]`` by key hash, independent of partitioning."""
    marked = with_split(df, key, test_share, seed)
    return [marked.where(F.col("split") == s).drop("split") for s in ("train", "test")]


def with_fold(df: DataFrame, key: str, folds: int = 3, seed: int = 1, salt: str = "fold", out: str = "fold") -> DataFrame:
    """Add a fold number 0..folds-1 to every row by hashing its key."""
    return df.withColumn(out, hash_bucket(col(key), salt, seed, folds).cast("int"))
