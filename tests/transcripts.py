"""Small transcripts for tests: only the columns that matter are given, the others have plain values."""

from pyspark.sql import DataFrame, Row, SparkSession

from unitwise.functions import course_key
from unitwise.plans.transcripts import clean_transcript
from unitwise.sources.tables import SCHEMAS

DEFAULTS = {"term": 201803, "grade": "A", "units": 4.0, "majcd": "277", "degmajor": "277", "degterm": 201914, "firstregtermcd": 201592}


def raw_transcript(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """``course`` is given as department and number with a space; rows are numbered from 1."""
    out = []
    for number, given in enumerate(rows, 1):
        values = dict.fromkeys(SCHEMAS["transcript"].fieldNames()) | DEFAULTS | {"row_no": number} | given
        dept, _, course = values.pop("course", "ENGRMAE 189").partition(" ")
        out.append(Row(**values | {"deptname": dept, "coursenumber": course}))
    return spark.createDataFrame(out, SCHEMAS["transcript"])


def transcript(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return clean_transcript(raw_transcript(spark, rows), course_key().alias("course"))
