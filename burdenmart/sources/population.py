"""Population API responses: choosing the responses to stage and parsing their JSON bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from burdenmart import schemas


def read_population_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved population API responses, one row per request, bodies kept as received."""
    return spark.read.schema(schemas.POPULATION_RESPONSES).parquet(path)


def latest_successful(responses: DataFrame) -> DataFrame:
    """Per requested period list, the HTTP 200 response fetched last; others are ignored."""
    w = Window.partitionBy("periods").orderBy(F.col("fetched_at").desc(),
                                              F.col("response_id").desc())
    return (responses.filter(F.col("http_status") == 200)
            .withColumn("_rank", F.row_number().over(w))
            .filter("_rank = 1").drop("_rank"))


def parse_body(body: str = "body", strict: bool = True):
    """Parse a body as a JSON array of flat objects.

    With ``strict`` a body that is anything else fails the job; otherwise it parses to NULL. The
    brackets are checked because the JSON reader also takes a single object and an empty text. The
    body is read as the value of a field, because the reader ignores what follows the first value.
    """
    options = {"mode": "FAILFAST"} if strict else {"mode": "PERMISSIVE"}
    is_array = F.col(body).rlike(r"(?s)\A\s*\[.*\]\s*\z")
    wrapped = F.concat(F.lit('{"elements":'), F.col(body), F.lit("}"))
    schema = StructType([StructField("elements", schemas.POPULATION_BODY)])
    parsed = F.when(is_array, F.from_json(wrapped, schema, options)["elements"])
    return parsed.otherwise(F.raise_error(F.lit("a population response is not a JSON array"))
                            ) if strict else parsed


def spread_bodies(responses: DataFrame) -> DataFrame:
    """Spread responses over tasks by id so large bodies are parsed in parallel.

    A response table has few rows holding megabytes each; left alone they sit in one
    file split and would be parsed one after another in a single task.
    """
    n = responses.sparkSession.sparkContext.defaultParallelism
    return responses.repartition(n, "response_id")


def explode_elements(responses: DataFrame, strict: bool = True,
                     keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per element of each body after the header element (position 0).

    ``pos`` is the element's position in its body, so body order can be recovered.
    """
    if "response_id" in responses.columns:
        responses = spread_bodies(responses)
    parsed = responses.select(*keep, parse_body("body", strict).alias("_elements"))
    exploded = parsed.select(*keep, F.posexplode("_elements").alias("pos", "_e"))
    return exploded.filter(F.col("pos") > 0).select(
        *keep, "pos", *[F.col("_e")[f].alias(f) for f in schemas.POPULATION_FIELDS])


def valid_successful(responses: DataFrame) -> DataFrame:
    """HTTP 200 responses whose body parses as a JSON array of objects."""
    return (responses.filter(F.col("http_status") == 200)
            .filter(parse_body("body", strict=False).isNotNull()))
