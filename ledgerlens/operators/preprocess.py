"""Fitted preprocessing as ``pyspark.ml`` stages: imputers, a z-score scaler and a one-hot encoder.

MLlib's own ``Imputer`` and ``StandardScaler`` differ from what the features
need: ``Imputer`` takes an approximate median, ``StandardScaler`` divides by
the sample deviation and does not centre by default, and ``OneHotEncoder``
orders categories by frequency and drops one. These stages instead:

* fit with aggregations (bucketed exact medians, ``avg`` / ``stddev_pop``,
  deterministic ``mode``), so only one value per column reaches the driver;
* apply as plain column expressions, which stay inside whole-stage codegen;
* keep their fitted values as ``Params``, so a ``PipelineModel`` holding them
  saves and loads with the default ML readers and writers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import features as feature_ops
from ledgerlens.operators.ordering import exact_quantiles


class _Persistable(DefaultParamsReadable, DefaultParamsWritable):
    pass


class _HasFloats(Params):
    values = Param(Params._dummy(), "values", "fitted value per input column", TypeConverters.toListFloat)
    present = Param(Params._dummy(), "present", "whether a fitted value exists per column", TypeConverters.toList)


# ---------------------------------------------------------------- median imputer


class MedianImputerModel(Model, HasInputCols, _HasFloats, _Persistable):
    """Replaces nulls in each input column by its fitted median; columns become doubles."""

    @keyword_only
    def __init__(self, inputCols=None, values=None, present=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def medians(self) -> list[float | None]:
        return [v if p else None for v, p in zip(self.getOrDefault("values"), self.getOrDefault("present"))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        for c, m in zip(self.getInputCols(), self.medians()):
            fill = F.lit(m).cast("double") if m is not None else F.lit(None).cast("double")
            out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), fill))
        return out


class MedianImputer(Estimator, HasInputCols, _Persistable):
    """Fits the exact median (linear interpolation) of each column over its non-null values.

    The medians come from bucketed exact quantiles, so a column with very many
    distinct values is never gathered in one task.
    """

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        long = dataset.select(
            F.explode(F.array(*[F.struct(F.lit(i).alias("_col"), F.col(c).cast("double").alias("_x"))
                                for i, c in enumerate(cols)])).alias("_s")
        ).select("_s.*")
        found = {r["_col"]: r["_q"][0] for r in exact_quantiles(long, ["_col"], "_x", [0.5]).collect()}
        vals = [found.get(i) for i in range(len(cols))]
        return MedianImputerModel(
            inputCols=cols, values=[v if v is not None else 0.0 for v in vals], present=[v is not None for v in vals]
        )


# ---------------------------------------------------------------- mode imputer


class ModeImputerModel(Model, HasInputCols, _Persistable):
    """Replaces nulls in each input column by its fitted most frequent value."""

    modes = Param(Params._dummy(), "modes", "fitted mode per input column", TypeConverters.toListString)
    present = Param(Params._dummy(), "present", "whether a mode exists per column", TypeConverters.toList)
    indicatorSuffix = Param(Params._dummy(), "indicatorSuffix", "suffix of a flag column; empty for none",
                            TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, modes=None, present=None, indicatorSuffix=""):
        super().__init__()
        self._setDefault(indicatorSuffix="")
        self._set(**self._input_kwargs)

    def fitted_modes(self) -> list[str | None]:
        return [m if p else None for m, p in zip(self.getOrDefault("modes"), self.getOrDefault("present"))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        suffix = self.getOrDefault("indicatorSuffix")
        for c, m in zip(self.getInputCols(), self.fitted_modes()):
            if suffix:
                out = out.withColumn(f"{c}{suffix}", F.col(c).isNull() & F.lit(m is not None))
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(m).cast("string")))
        return out


class ModeImputer(Estimator, HasInputCols, _Persistable):
    """Fits the most frequent non-null value of each column; ties go to the smallest value."""

    indicatorSuffix = ModeImputerModel.indicatorSuffix

    @keyword_only
    def __init__(self, inputCols=None, indicatorSuffix=""):
        super().__init__()
        self._setDefault(indicatorSuffix="")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        cols = self.getInputCols()
        row = dataset.agg(*[F.mode(F.col(c).cast("string"), True).alias(c) for c in cols]).first()
        vals = [row[c] for c in cols]
        return ModeImputerModel(
            inputCols=cols, modes=[v if v is not None else "" for v in vals], present=[v is not None for v in vals],
            indicatorSuffix=self.getOrDefault("indicatorSuffix"),
        )


# ---------------------------------------------------------------- z-score scaler


class ZScoreScalerModel(Model, HasInputCols, _Persistable):
    """(x - mean) / scale per column; nulls stay null."""

    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted scales", TypeConverters.toListFloat)
    outputSuffix = Param(Params._dummy(), "outputSuffix", "suffix for output columns; empty replaces",
                         TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, means=None, scales=None, outputSuffix=""):
        super().__init__()
        self._setDefault(outputSuffix="")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        suffix = self.getOrDefault("outputSuffix")
        for c, m, s in zip(self.getInputCols(), self.getOrDefault("means"), self.getOrDefault("scales")):
            out = out.withColumn(f"{c}{suffix}", (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
        return out


class ZScoreScaler(Estimator, HasInputCols, _Persistable):
    """Fits mean and population standard deviation per column; a zero deviation scales by 1."""

    outputSuffix = ZScoreScalerModel.outputSuffix

    @keyword_only
    def __init__(self, inputCols=None, outputSuffix=""):
        super().__init__()
        self._setDefault(outputSuffix="")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ZScoreScalerModel:
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = dataset.agg(*aggs).first()
        means = [row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        scales = [row[f"s{i}"] if row[f"s{i}"] else 1.0 for i in range(len(cols))]
        return ZScoreScalerModel(
            inputCols=cols, means=means, scales=scales, outputSuffix=self.getOrDefault("outputSuffix")
        )


# ---------------------------------------------------------------- one-hot encoder


class OneHotModel(Model, _Persistable):
    """One 0/1 double column ``<inputCol>_<category>`` per fitted category; other values give all zeros."""

    inputCol = Param(Params._dummy(), "inputCol", "column to encode", TypeConverters.toString)
    categories = Param(Params._dummy(), "categories", "fitted categories, in output order",
                       TypeConverters.toListString)
    dropInput = Param(Params._dummy(), "dropInput", "drop the encoded column", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol=None, categories=None, dropInput=True):
        super().__init__()
        self._setDefault(dropInput=True)
        self._set(**self._input_kwargs)

    def output_columns(self) -> list[str]:
        """Column names; of names that differ only in case, all but the first get a number."""
        names, used = [], set()
        for v in self.getOrDefault("categories"):
            name = base = f"{self.getOrDefault('inputCol')}_{v}"
            number = 2
            while name.lower() in used:
                name, number = f"{base}_{number}", number + 1
            used.add(name.lower())
            names.append(name)
        return names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        c = self.getOrDefault("inputCol")
        encoded = [
            F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("double"), F.lit(0.0)).alias(name)
            for v, name in zip(self.getOrDefault("categories"), self.output_columns())
        ]
        kept = [F.col(f"`{x}`") for x in dataset.columns if not (x == c and self.getOrDefault("dropInput"))]
        return dataset.select(*kept, *encoded)


class OneHotEncoderStage(Estimator, _Persistable):
    """Fits the sorted distinct non-null values of a column, or takes a fixed category list.

    The values are brought to the driver and become columns, so the column should be a category
    and not an identifier. They are compared exactly: ``App`` and ``app`` are two categories.
    """

    inputCol = OneHotModel.inputCol
    categories = Param(Params._dummy(), "categories", "fixed categories; empty to fit", TypeConverters.toListString)
    dropInput = OneHotModel.dropInput

    @keyword_only
    def __init__(self, inputCol=None, categories=None, dropInput=True):
        super().__init__()
        self._setDefault(categories=[], dropInput=True)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        c = self.getOrDefault("inputCol")
        fixed = self.getOrDefault("categories")
        if fixed:
            cats = list(fixed)
        else:
            values = dataset.where(F.col(c).isNotNull()).select(F.col(c).cast("string").alias("v")).distinct()
            cats = [r["v"] for r in values.orderBy("v").collect()]
        return OneHotModel(inputCol=c, categories=cats, dropInput=self.getOrDefault("dropInput"))


def one_hot_long(df: DataFrame, key: str, column: str, categories: Sequence[str]) -> DataFrame:
    """Long form of a one-hot encoding: one row per key and category with a 0/1 indicator."""
    cats = F.array(*[F.lit(v) for v in categories])
    return df.select(key, F.col(column).cast("string").alias("_v"), F.explode(cats).alias("category")).select(
        key, "category", F.coalesce((F.col("_v") == F.col("category")).cast("double"), F.lit(0.0)).alias("indicator")
    )


# ---------------------------------------------------------------- table stages


class CustomerFeatureAggregator(Transformer, _Persistable):
    """Transactions in, one behaviour row per customer out (see ``operators.features``)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return feature_ops.customer_features(dataset)


class DropColumns(Transformer, _Persistable):
    """Drops the named columns; an unknown name is an error rather than silently ignored."""

    columns = Param(Params._dummy(), "columns", "columns to drop", TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.getOrDefault("columns")
        unknown = [c for c in names if c not in dataset.columns]
        if unknown:
            raise ValueError(f"cannot drop unknown columns: {unknown}")
        return dataset.drop(*names)
