"""Display, validate and save capture configurations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import naming
from rowtide.functions.text import SECRET_MASK, digest, is_blank
from rowtide.model import FORM_FIELDS, INIT, LOCATION_FIELDS, SOURCE_TYPES
from rowtide.sinks.table import Table
from rowtide.toolkit.claims import resolve_claims, encode_claim_keys
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join
from rowtide.toolkit.timeline import Timeline, earlier_min, running_count

SAVED = "SAVED"
_MAX_CONFIG_ID = 2**63 - 1


def mask_passwords(configs: DataFrame) -> DataFrame:
    """Replace every password with the same mask, which also hides whether one is set."""
    return configs.withColumn("password", F.lit(SECRET_MASK))


def editable_forms(configs: DataFrame) -> DataFrame:
    """Return each configuration's id and form fields, without status, message or timestamps."""
    return mask_passwords(configs.select("id", *FORM_FIELDS))


def deployment_settings(configs: DataFrame) -> DataFrame:
    """Derive each configuration's handler, connector name, topics and table include list."""
    return configs.select(
        "id",
        naming.handler().alias("handler"),
        naming.capture_uid().alias("uid"),
        naming.topic_prefix().alias("topic_prefix"),
        naming.offset_topic().alias("offset_topic"),
        naming.include_list().alias("table_include_list"),
    )


def find_violations(requests: DataFrame) -> DataFrame:
    """Return one row per request and field that fails validation. Field values are omitted."""
    return requests.select("request_id", F.inline(_field_violations()))


def find_conflicts(configs: DataFrame) -> DataFrame:
    """Find stored configurations that duplicate the name or location of one with a lower id."""
    claims = configs.select("id", "name", _location_fingerprint().alias("location"))
    claims = claims.unpivot("id", ["name", "location"], "kind", "claim").dropna()
    ranked = Timeline.of(claims, ["kind", "claim"], "id").scan(
        claims, first_id=earlier_min(F.col("id")), place=running_count()
    )
    earlier_count = (F.col("place") - 1).alias("earlier")
    return ranked.where(F.col("place") > 1).select(
        "id", "kind", "first_id", earlier_count
    )


def evaluate_requests(requests: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the `verdict` each `request_id` would get if the requests were saved sequentially."""
    unique_keys = digest("name").alias("left"), _location_fingerprint().alias("right")
    valid_requests = requests.where(F.size(_field_violations()) == 0)
    requested = valid_requests.select(F.col("request_id").alias("id"), *unique_keys)
    existing = configs.select(*unique_keys)
    claims = materialize(
        encode_claim_keys(requested.unionByName(existing, allowMissingColumns=True))
    )
    name_owners = resolve_claims(claims.dropna()).select(
        "left", F.col("id").alias("name_holder")
    )
    owner_id = F.col("name_holder")
    request_id = F.col("id")
    verdict = (
        F.when(owner_id == request_id, SAVED)
        .when(F.col("left").isNull() | (owner_id < request_id), "NAME_TAKEN")
        .otherwise("LOCATION_TAKEN")
    )
    verdicts = skew_join(claims, name_owners, ["left"], "left").select(
        request_id.alias("request_id"), verdict.alias("verdict")
    )
    evaluated = requests.select("request_id").join(verdicts, "request_id", "left")
    return evaluated.fillna({"verdict": "INVALID"})


def save_requests(requests: DataFrame, configs: Table, rejections: Table) -> DataFrame:
    """Append accepted requests to `configs` with new ids, and the rest to `rejections`.

    Resubmission is idempotent: both tables store the `request_id`, and a previously processed
    request keeps its verdict. Returns each request's `request_id`, `name`, `verdict` and, if it was
    saved, `config_id`.
    """
    existing = configs.read()
    pending = requests.join(_stored_verdicts(configs, rejections), "request_id", "anti")
    # Materialize only ids and verdicts, so passwords are never written outside `configs`.
    verdicts = materialize(evaluate_requests(pending, existing))
    is_saved = F.col("verdict") == SAVED
    # Write rejections first: if the run fails between writes, only acceptable requests remain.
    rejected = requests.drop("password").join(verdicts.where(~is_saved), "request_id")
    _, ids = run_concurrently(
        lambda: rejections.append(rejected),
        lambda: _allocate_ids(verdicts.where(is_saved), existing),
    )
    configs.append(
        _requests_to_configs(requests.join(ids, "request_id")).select(existing.columns)
    )
    return _stored_verdicts(configs, rejections).join(requests, "request_id", "semi")


def to_saved_configs(configs: DataFrame) -> DataFrame:
    """Convert existing configurations to the schema used by `save_requests`."""
    return configs.withColumn("request_id", F.lit(None).cast("bigint"))


def _stored_verdicts(configs: Table, rejections: Table) -> DataFrame:
    saved = configs.read().where(F.col("request_id").isNotNull())
    verdicts = saved.select(
        "request_id",
        "name",
        F.lit(SAVED).alias("verdict"),
        F.col("id").alias("config_id"),
    )
    if not rejections.exists():
        return verdicts
    rejected = rejections.read().select("request_id", "name", "verdict")
    return verdicts.unionByName(rejected, allowMissingColumns=True)


def _allocate_ids(accepted: DataFrame, configs: DataFrame) -> DataFrame:
    """Assign each `request_id` an unused `id`, increasing in request order."""
    numbered = Timeline.of(accepted, ["verdict"], "request_id").scan(
        accepted, number=running_count()
    )
    new_id = F.col("number") + F.lit(
        _find_free_id_range(configs, accepted.count())
    ).cast("bigint")
    return numbered.select("request_id", new_id.alias("id"))


def _find_free_id_range(configs: DataFrame, count: int) -> int:
    """Return an id followed by `count` unused ids: the current maximum, unless that overflows."""
    max_id = configs.agg(F.max("id")).first()[0] or 0
    if max_id + count <= _MAX_CONFIG_ID:
        return max_id
    block_bits = count.bit_length()
    used_blocks = (
        configs.where(F.col("id") >= 0)
        .select(F.shiftright("id", block_bits).alias("id"))
        .distinct()
    )
    candidate_blocks = (
        used_blocks.select(F.col("id") + 1)
        .union(configs.sparkSession.range(1))
        .toDF("id")
    )
    return (
        candidate_blocks.subtract(used_blocks).agg(F.min("id")).first()[0] << block_bits
    )


def _requests_to_configs(requests: DataFrame) -> DataFrame:
    new_columns = {
        "running_status": F.lit(INIT),
        "msg": F.lit(None).cast("string"),
        "created_at": F.col("requested_at"),
        "updated_at": F.col("requested_at"),
        "deleted_at": F.lit(None).cast("timestamp_ntz"),
    }
    return requests.withColumns(new_columns)


def _location_fingerprint() -> Column:
    """Hash the source table's location. An incomplete one yields null, which never conflicts."""
    return F.when(F.concat(*LOCATION_FIELDS).isNotNull(), digest(*LOCATION_FIELDS))


def _field_violations() -> Column:
    def validate_field(field: str) -> Column:
        value = F.col(field)
        problem = F.when(value.isNull(), "missing")
        if field == "datasource_type":
            problem = problem.when(~value.isin(*SOURCE_TYPES), "unknown")
        else:
            problem = problem.when(is_blank(value), "blank")
        return F.struct(F.lit(field).alias("field"), problem.alias("problem"))

    return F.filter(
        F.array(*map(validate_field, FORM_FIELDS)),
        lambda result: result["problem"].isNotNull(),
    )
