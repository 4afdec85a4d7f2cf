"""Validate a site's metadata document against the live feed before it is used for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.sql import array, double, literal
from riskward.models import metadata
from riskward.models.icu import IcuFeatures
from riskward.operators.columns import project
from riskward.operators.summaries import aggregate_with_expected_keys
from riskward.sources.storage import (
    new_temp_path,
    read_json_document,
    save_table,
    write_document,
)
from riskward.sources.tables import Inputs, read_table, resolve_source


def metadata_document_load(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Encode the feed using a site's metadata document, passed as ``feature_spec``, and profile every model input.

    Writes ``matrix`` in the document's column order, along with ``elements.json``. Inputs that the document lists but
    does not define are null. ``level`` is the category level of an indicator column, if that level is numeric.
    """
    out_dir = out_dir or new_temp_path(spark, "metadata")
    spec_path = resolve_source(inputs, "feature_spec")
    if not str(spec_path).endswith(".json"):
        raise ValueError(
            "Give the path of a metadata document, ending in .json, as the table feature_spec"
        )
    elements = metadata.elements(read_json_document(spark, spec_path))
    features = IcuFeatures.load(spark, inputs)
    encoded_exprs = features.spec.encoded(as_numbers=True)
    vector_expr = f"CAST({array(encoded_exprs.get(element.input_name, 'NULL') for element in elements)} AS array<double>)"
    values_df = features.values(
        read_table(spark, inputs, "live_feed", spread=True), ["feed_id"]
    )
    matrix_df = save_table(
        project(values_df, ["feed_id"], {"features": vector_expr}), f"{out_dir}/matrix"
    )
    write_document(
        spark, f"{out_dir}/elements.json", [element.element for element in elements]
    )

    levels_expr = array(
        double(None if isinstance(element.level, str) else element.level)
        for element in elements
    )
    agg_exprs = {
        "element": f"string(get({literal(element.element for element in elements)}, place))",
        "feature": f"string(get({literal(element.feature for element in elements)}, place))",
        "level": f"double(get({levels_expr}, place))",
        **{
            "live_mean": "avg(value)",
            "live_min": "min(value)",
            "live_max": "max(value)",
        },
    }
    exploded_df = matrix_df.selectExpr("posexplode(features) AS (place, value)")
    return aggregate_with_expected_keys(
        exploded_df, "place", range(len(elements)), agg_exprs, "int"
    )
