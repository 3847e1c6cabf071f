"""Validation, header reading, classification and normalisation of inbox files.

All of it is narrow: header facts and stub predictions are computed row by
row on the listing before repeated rows are removed, so file bytes never
cross a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phylloscope import schemas
from phylloscope.functions import classify, images, numeric
from phylloscope.sources.inbox import DISCOVERED_COLUMNS, inbox_entries, supported

NOT_FOUND = "Image file not found: "
UNSUPPORTED = "Unsupported image extension: "
INVALID = "Invalid image file: "


def clock_column(clock: dt.datetime | Column | None) -> Column:
    """The job's clock as a timestamp column; the current time when not given."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock
    return F.lit(clock).cast("timestamp")


def check_entries(listing: DataFrame,
                  suffixes: Sequence[str] = schemas.DEFAULT_SUFFIXES,
                  keep_content: bool = False) -> DataFrame:
    """Direct inbox entries (repeats kept) with header facts and the first failing check.

    Checks in order: content missing, unsupported suffix, not a valid PNG or
    JPEG header.  Only files with a supported suffix have their bytes looked at.
    """
    entries = inbox_entries(listing)
    is_supported = supported(F.col("suffix"), suffixes)
    header = images.image_header(F.when(is_supported, F.col("content")))
    error = (F.when(F.col("content").isNull(), F.concat(F.lit(NOT_FOUND), F.col("path")))
             .when(~is_supported, F.concat(F.lit(UNSUPPORTED), F.col("suffix")))
             .when(F.col("_header").isNull(), F.concat(F.lit(INVALID), F.col("path"))))
    return (entries.withColumn("_header", header)
            .withColumn("error_message", error)
            .withColumn("is_valid", F.col("error_message").isNull())
            .withColumn("is_supported", is_supported)
            .select(*DISCOVERED_COLUMNS, "is_supported", "is_valid", "error_message",
                    (F.col("content").isNotNull()).alias("has_content"),
                    F.col("_header.format").alias("format"),
                    F.col("_header.width").alias("width"),
                    F.col("_header.height").alias("height"),
                    F.col("_header.mode").alias("mode"),
                    *(["content"] if keep_content else [])))


def validate_images(listing: DataFrame,
                    suffixes: Sequence[str] = schemas.DEFAULT_SUFFIXES) -> DataFrame:
    """Every direct inbox file, any suffix, once: ``path, is_valid, error_message``."""
    return (check_entries(listing, suffixes)
            .select("path", "is_valid", "error_message")
            .distinct())


def checked_candidates(listing: DataFrame,
                       suffixes: Sequence[str] = schemas.DEFAULT_SUFFIXES) -> DataFrame:
    """Inbox candidates (supported suffix) once each, with validity and header facts."""
    # Repeated listing rows are copies with equal header facts, so whole-row
    # distinct removes them with a hash aggregate after the bytes are dropped.
    return (check_entries(listing, suffixes)
            .where(F.col("is_supported"))
            .drop("is_supported")
            .distinct())


def image_metadata(listing: DataFrame,
                   suffixes: Sequence[str] = schemas.DEFAULT_SUFFIXES) -> DataFrame:
    """Header facts of every valid inbox image; invalid files are absent."""
    return (checked_candidates(listing, suffixes)
            .where(F.col("is_valid"))
            .select("path", "filename", "suffix", "size_bytes", "width", "height", "format",
                    "mode"))


def scored_candidates(listing: DataFrame, suffixes: Sequence[str] = schemas.DEFAULT_SUFFIXES,
                      model: "Model | None" = None) -> DataFrame:
    """Inbox candidates once each, with validity, header facts and the model's raw output.

    The model sees the listing rows while they still carry their bytes, and
    only valid images get them (others pass NULL); repeated listing rows are
    removed after scoring, once the bytes are dropped, so no file's bytes
    cross a shuffle.
    """
    entries = (check_entries(listing, suffixes, keep_content=True)
               .where(F.col("is_supported")).drop("is_supported")
               .withColumn("content", F.when(F.col("is_valid"), F.col("content"))))
    return score_with_model(entries, model or STUB_MODEL).drop("content").distinct()


def _with_prediction(df: DataFrame, prediction: Column) -> DataFrame:
    return (df.withColumn("_p", prediction)
            .select(*df.columns, *[F.col(f"_p.{f}").alias(f) for f in classify.RESULT_FIELDS]))


PREDICTION_COLUMNS = ("path", "filename", "predicted_class", "confidence", "source_type", "notes")


def classify_by_keyword(candidates: DataFrame) -> DataFrame:
    """Candidates whose lower-cased name contains a rule keyword, classified by the first rule that matches."""
    return (_with_prediction(candidates, classify.keyword_match(F.col("filename")))
            .where(F.col("predicted_class").isNotNull())
            .select(*PREDICTION_COLUMNS))


def classify_by_hash(candidates: DataFrame) -> DataFrame:
    """Candidates no keyword rule matches, classified by the hash of the lower-cased name."""
    return (_with_prediction(candidates, classify.hash_fallback(F.col("filename")))
            .where(classify.keyword_match(F.col("filename")).isNull())
            .select(*PREDICTION_COLUMNS))


@dataclass(frozen=True)
class Model:
    """A classifier: a version string and a function from a frame of images to a prediction struct.

    ``predict`` receives the frame (``path``, ``filename``, ``content`` and
    header columns) and returns a struct column with ``predicted_class``,
    ``confidence`` (double or text), ``source_type`` and ``notes``.  Column
    expressions run in the JVM; a model that needs Python should return an
    iterator ``pandas_udf`` so that it is loaded once per task.
    """

    version: str
    predict: Callable[[DataFrame], Column]


STUB_MODEL = Model(schemas.STUB_MODEL_VERSION, lambda df: classify.stub_predict(F.col("filename")))

RAW_PREDICTION_TYPE = ("predicted_class string, confidence string, source_type string, "
                       "notes string, error string")


def pandas_model(version: str, loader: Callable[[], Callable[[pd.Series], pd.DataFrame]],
                 input_col: str = "content") -> Model:
    """A model run in Python workers, loaded once per task.

    ``loader()`` is called once in each task and returns ``predict``, which
    maps a batch (a pandas Series of ``input_col`` values) to a frame with
    ``predicted_class``, ``confidence``, ``source_type`` and ``notes``.  When
    a batch fails, its rows are predicted one by one, so a bad row yields an
    ``error`` text instead of failing the job.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = loader()
        fields = ["predicted_class", "confidence", "source_type", "notes"]

        def score(values: pd.Series) -> pd.DataFrame:
            try:
                out = predict(values).reindex(columns=fields)
                out["error"] = None
                return out
            except Exception:
                rows = []
                for value in values:
                    try:
                        one = predict(pd.Series([value])).reindex(columns=fields).iloc[0]
                        rows.append([*one.tolist(), None])
                    except Exception as exc:
                        rows.append([None, None, None, None, f"{type(exc).__name__}: {exc}"])
                return pd.DataFrame(rows, columns=[*fields, "error"])

        for batch in batches:
            present = batch.notna().to_numpy()
            out = pd.DataFrame(None, index=range(len(batch)), columns=[*fields, "error"],
                               dtype=object)
            if present.any():
                scored = score(batch[present].reset_index(drop=True))
                out.loc[present, :] = scored[[*fields, "error"]].to_numpy(dtype=object)
            out["confidence"] = out["confidence"].map(
                lambda v: None if v is None or v != v else str(v))
            yield out.astype(object).where(out.notna(), None)

    # Non-deterministic only so that the optimizer never copies the call into
    # a pushed-down filter: each image is scored once.
    udf = F.pandas_udf(run, RAW_PREDICTION_TYPE).asNondeterministic()
    return Model(version, lambda df: udf(F.col(input_col)))


def load_model(enabled: bool = True, model: Model | None = None) -> Model:
    """The supplied model, else the stub; a disabled stub keeps its rules under the fallback version."""
    if model is not None:
        return model
    if enabled:
        return STUB_MODEL
    return Model(schemas.FALLBACK_MODEL_VERSION, STUB_MODEL.predict)


def score_with_model(images_df: DataFrame, model: Model = STUB_MODEL) -> DataFrame:
    """Raw model output per image, stamped with the model's version.

    A failing prediction of one row is data: its ``error`` column holds the
    reason and its prediction fields are NULL.
    """
    struct = model.predict(images_df)
    predicted = (images_df.withColumn("_p", struct)
                 .select(*images_df.columns,
                         *[F.col(f"_p.{f}").alias(f) for f in classify.RESULT_FIELDS],
                         *([F.col("_p.error").alias("_model_error")]
                           if _has_error(images_df, struct)
                           else [F.lit(None).cast("string").alias("_model_error")])))
    missing = predicted["predicted_class"].isNull() & predicted["confidence"].isNull()
    error = F.coalesce(F.col("_model_error"),
                       F.when(missing, F.lit("model returned no prediction")))
    return (predicted.withColumn("model_version", F.lit(model.version))
            .withColumn("error", error).drop("_model_error"))


def _has_error(df: DataFrame, struct: Column) -> bool:
    return "error" in df.select(struct.alias("_p")).schema["_p"].dataType.fieldNames()


def normalize_columns(confidence: Column, threshold: float = schemas.DEFAULT_THRESHOLD
                      ) -> tuple[Column, Column]:
    """Clean confidence (parsed, clamped, 4 decimals) and its strict low-confidence flag."""
    clean = numeric.parse_confidence(confidence.cast("string"))
    return clean, clean < F.lit(threshold)


def normalize_predictions(raw: DataFrame, threshold: float = schemas.DEFAULT_THRESHOLD
                          ) -> DataFrame:
    """Clean predictions from raw model output.

    Confidence text is parsed strictly (junk, NULL and NaN give 0.0), clamped
    to [0, 1] and rounded to 4 decimals from the exact double, halves to
    even; low confidence is strictly below the threshold after rounding.
    Class and source type default to ``unknown``, notes to ''.
    """
    clean, low = normalize_columns(F.col("confidence"), threshold)
    keep = [c for c in raw.columns if c not in ("predicted_class", "confidence",
                                                 "source_type", "notes")]
    return raw.select(
        *keep,
        F.coalesce(F.col("predicted_class"), F.lit("unknown")).alias("predicted_class"),
        clean.alias("confidence"),
        low.alias("is_low_confidence"),
        F.coalesce(F.col("source_type"), F.lit("unknown")).alias("source_type"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"))


def predict_images(listing: DataFrame, threshold: float = schemas.DEFAULT_THRESHOLD,
                   suffixes: Sequence[str] = schemas.DEFAULT_SUFFIXES,
                   clock: dt.datetime | Column | None = None,
                   model: Model = STUB_MODEL) -> DataFrame:
    """Validate, classify and normalise every valid inbox image, recording nothing."""
    scored = scored_candidates(listing, suffixes, model).where(F.col("is_valid"))
    conf = numeric.clamp_round4(scored["confidence"].cast("double"))
    return scored.select(
        "path", "filename",
        F.coalesce(F.col("predicted_class"), F.lit("unknown")).alias("predicted_class"),
        conf.alias("confidence"),
        "model_version",
        clock_column(clock).alias("processed_at"),
        (conf < F.lit(threshold)).alias("is_low_confidence"),
        F.coalesce(F.col("source_type"), F.lit("unknown")).alias("source_type"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"))
