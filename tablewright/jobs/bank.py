"""Bank phone-campaign normalisation, profiling and outcome model.

The one-row-per-client campaign file is split into three narrow tables sharing
``client_id``: client attributes (dotted labels such as ``admin.`` normalised
to underscores, ``unknown`` education made NULL, yes/no flags as booleans),
campaign facts (outcome flags and the last contact date in 2022) and the
economic indicators at contact time. Profiles describe the text columns and
the frequencies of the categorical values; a logistic-regression pipeline
learns each client's chance of saying yes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import date_from_parts, month_start
from tablewright.functions.text import flag_equals, replace_text
from tablewright.operators.aggregates import value_counts
from tablewright.operators.profile import describe_text
from tablewright.sources.files import read_parquet, shape_of, write_csv

# Declared schema of the campaign file.
CAMPAIGN_SCHEMA = (
    "client_id BIGINT, age BIGINT, job STRING, marital STRING, education STRING, credit_default STRING, "
    "mortgage STRING, month STRING, day BIGINT, contact_duration BIGINT, number_contacts BIGINT, "
    "previous_campaign_contacts BIGINT, previous_outcome STRING, cons_price_idx DOUBLE, "
    "euribor_three_months DOUBLE, campaign_outcome STRING"
)

# Year of the campaign; the file gives only month and day of the last contact.
CAMPAIGN_YEAR = 2022

# Categorical columns whose value frequencies are profiled.
CATEGORICAL = ["job", "marital", "education", "credit_default", "mortgage", "previous_outcome", "campaign_outcome"]


def load_campaign(spark: SparkSession, path: str, view: str = "bank_marketing") -> DataFrame:
    """Read the campaign file with its declared schema and register it as a named view."""
    df = read_parquet(spark, path, CAMPAIGN_SCHEMA)
    df.createOrReplaceTempView(view)
    return df


def _campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_campaign(spark, f"{tables_dir}/bank_marketing.parquet")


def client_table(raw: DataFrame) -> DataFrame:
    """Client attributes with normalised labels and yes/no flags; one row per input row."""
    education = replace_text("education", ".", "_")
    return raw.select(
        "client_id", "age",
        replace_text("job", ".", "_").alias("job"),
        "marital",
        F.nullif(education, F.lit("unknown")).alias("education"),
        flag_equals("credit_default", "yes").alias("credit_default"),
        flag_equals("mortgage", "yes").alias("mortgage"),
    )


def campaign_table(raw: DataFrame, year: int = CAMPAIGN_YEAR) -> DataFrame:
    """Contact facts with outcome flags and the last contact date; impossible dates fail."""
    return raw.select(
        "client_id", "number_contacts", "contact_duration", "previous_campaign_contacts",
        flag_equals("previous_outcome", "success").alias("previous_outcome"),
        flag_equals("campaign_outcome", "yes").alias("campaign_outcome"),
        date_from_parts(year, "month", "day").alias("last_contact_date"),
    )


def economics_table(raw: DataFrame) -> DataFrame:
    """Economic indicators at contact time."""
    return raw.select("client_id", "cons_price_idx", "euribor_three_months")


def split_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """The three narrow tables, each a projection of the one parent (no shuffle)."""
    return {"client": client_table(raw), "campaign": campaign_table(raw), "economics": economics_table(raw)}


def run_split(spark: SparkSession, campaign_path: str, out_dir: str) -> DataFrame:
    """Entry point: write the three tables as CSV, re-read each and check rows and columns.

    Returns ``(table, rows, columns, expected_rows, expected_columns, ok)``.
    """
    raw = load_campaign(spark, campaign_path)
    checks = None
    n = raw.count()
    for name, table in split_tables(raw).items():
        path = f"{out_dir.rstrip('/')}/{name}.csv"
        write_csv(table, path)
        shape = shape_of(spark, path, table.schema).select(
            F.lit(name).alias("table"), "rows", "columns",
            F.lit(n).alias("expected_rows"), F.lit(len(table.columns)).alias("expected_columns"))
        checks = shape if checks is None else checks.unionByName(shape)
    return checks.withColumn("ok", (F.col("rows") == F.col("expected_rows"))
                             & (F.col("columns") == F.col("expected_columns")))


def success_by_month(campaign: DataFrame) -> DataFrame:
    """Contacts, successes, success rate and mean contact duration per month of last contact."""
    return (campaign.groupBy(month_start("last_contact_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("campaign_outcome")).alias("successes"),
        F.avg("contact_duration").alias("avg_duration"),
    ).withColumn("success_rate", F.col("successes") / F.col("contacts"))
        .select("month_start", "contacts", "successes", "success_rate", "avg_duration"))


def text_profile(raw: DataFrame) -> DataFrame:
    """Count, distinct count, top value and its frequency of every text column."""
    return describe_text(raw)


def category_counts(raw: DataFrame) -> DataFrame:
    """Frequency of each value of the categorical columns."""
    return value_counts(raw, CATEGORICAL)


# ---------------------------------------------------------------- outcome model

def _feature_columns(raw: DataFrame) -> tuple[list[str], list[str]]:
    skip = {"client_id", "campaign_outcome"}
    text = [f.name for f in raw.schema.fields if f.name not in skip and f.dataType.simpleString() == "string"]
    numeric = [f.name for f in raw.schema.fields if f.name not in skip and f.name not in text]
    return text, numeric


def outcome_pipeline(raw: DataFrame) -> Pipeline:
    """Indexing and one-hot encoding of text features, scaling, logistic regression."""
    text, numeric = _feature_columns(raw)
    indexed = [f"{c}_idx" for c in text]
    encoded = [f"{c}_vec" for c in text]
    return Pipeline(stages=[
        StringIndexer(inputCols=text, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, *numeric], outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])


def with_label(raw: DataFrame) -> DataFrame:
    """Add the numeric label: 1.0 when the client said yes, else 0.0."""
    return raw.withColumn("label", flag_equals("campaign_outcome", "yes").cast("double"))


def train_outcome_model(train: DataFrame, model_path: str) -> PipelineModel:
    """Fit the pipeline on labelled rows and save it to ``model_path``."""
    model = outcome_pipeline(train).fit(with_label(train))
    model.write().overwrite().save(model_path)
    return model


def score_outcome(model_path: str, rows: DataFrame) -> DataFrame:
    """Load a saved model and score rows: ``(client_id, probability)`` of a yes."""
    model = PipelineModel.load(model_path)
    scored = model.transform(rows)
    return scored.select("client_id", vector_to_array("probability")[1].alias("probability"))


def holdout_split(raw: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by client id: every ``folds``-th client is held out."""
    held = F.pmod(F.col("client_id"), F.lit(folds)) == 0
    return raw.where(~held), raw.where(held)


# ---------------------------------------------------------------- queries over a tables folder

def client_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_table(_campaign(spark, tables_dir))


def campaign_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_table(_campaign(spark, tables_dir))


def economics_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return economics_table(_campaign(spark, tables_dir))


def success_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return success_by_month(campaign_table(_campaign(spark, tables_dir)))


def text_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_profile(_campaign(spark, tables_dir))


def category_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_counts(_campaign(spark, tables_dir))


def outcome_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training clients, save the model, then score the held-out clients from the saved copy."""
    from tablewright.plans.workspace import scratch_dir

    train, held_out = holdout_split(_campaign(spark, tables_dir))
    path = scratch_dir(spark, "campaign-outcome-model")
    train_outcome_model(train, path)
    return score_outcome(path, held_out)


# ---------------------------------------------------------------- expected-result SQL (DuckDB dialect)

CLIENT_TABLE_SQL = """
SELECT client_id, age, replace(job, '.', '_') AS job, marital,
       nullif(replace(education, '.', '_'), 'unknown') AS education,
       coalesce(credit_default = 'yes', false) AS credit_default, coalesce(mortgage = 'yes', false) AS mortgage
FROM bank_marketing
"""

CAMPAIGN_TABLE_SQL = """
SELECT client_id, number_contacts, contact_duration, previous_campaign_contacts,
       coalesce(previous_outcome = 'success', false) AS previous_outcome,
       coalesce(campaign_outcome = 'yes', false) AS campaign_outcome,
       make_date(2022, list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(month)), day::INT) AS last_contact_date
FROM bank_marketing
"""

ECONOMICS_TABLE_SQL = "SELECT client_id, cons_price_idx, euribor_three_months FROM bank_marketing"

SUCCESS_BY_MONTH_SQL = f"""
WITH c AS ({CAMPAIGN_TABLE_SQL})
SELECT date_trunc('month', last_contact_date)::DATE AS month_start, count(*)::BIGINT AS contacts,
       count(*) FILTER (WHERE campaign_outcome)::BIGINT AS successes,
       (count(*) FILTER (WHERE campaign_outcome))::DOUBLE / count(*) AS success_rate,
       avg(contact_duration) AS avg_duration
FROM c GROUP BY 1
"""

_TEXT_COLUMNS = ["job", "marital", "education", "credit_default", "mortgage", "month", "previous_outcome",
                 "campaign_outcome"]

TEXT_PROFILE_SQL = f"""
WITH cells AS (UNPIVOT (SELECT {', '.join(_TEXT_COLUMNS)} FROM bank_marketing)
               ON {', '.join(_TEXT_COLUMNS)} INTO NAME column_name VALUE value),
f AS (SELECT column_name, value, count(*) AS freq FROM cells WHERE value IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY freq DESC, value) AS r FROM f)
SELECT column_name, sum(freq)::BIGINT AS count, count(*)::BIGINT AS unique,
       max(value) FILTER (WHERE r = 1) AS top, max(freq) FILTER (WHERE r = 1)::BIGINT AS freq
FROM t GROUP BY column_name
"""

CATEGORY_COUNTS_SQL = f"""
WITH cells AS (UNPIVOT (SELECT {', '.join(CATEGORICAL)} FROM bank_marketing)
               ON {', '.join(CATEGORICAL)} INTO NAME column_name VALUE value)
SELECT column_name, value, count(*)::BIGINT AS count FROM cells WHERE value IS NOT NULL
GROUP BY 1, 2 ORDER BY column_name, count DESC
"""
