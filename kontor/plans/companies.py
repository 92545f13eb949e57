"""The register of companies, kept from the request logs of two servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.requests import BODY_SCHEMAS, as_long, first_copies, is_json_object
from ..sources.tables import as_tables
from .common import output_folder, quarantine, write_table
from .entities import COMPANY_PROFILE_COLUMNS, LOGO_PREFIX, company_requests

CREATE, UPDATE, LOGO = (("POST", "/users/createCompanyData"), ("PUT", "/users/updateCompanyDetail"),
                        ("POST", "/users/change_image"))
PROFILE = (*COMPANY_PROFILE_COLUMNS, "gst_amount")


def company_register(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Every company with its current profile and logo, and how many requests
    took effect on it.

    Requests of both logs count in the order of their receipt. A company is
    registered under the id reserved for it, unless that is taken; from then on
    its profile and logo can change. Since each change replaces the whole
    profile or logo, the last one decides. Writes ``company_data`` and
    ``company_logo`` anew and quarantines requests without effect.
    """
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "company_register")
    log = t.company_requests.unionByName(t.write_requests, True)

    def is_route(route: tuple[str, str]) -> F.Column:
        return (F.col("method") == route[0]) & (F.col("path") == route[1])

    body = StructType(BODY_SCHEMAS[UPDATE[1]].fields + [BODY_SCHEMAS[LOGO[1]]["image"]])
    sent = (first_copies(log.where(is_route(CREATE) | is_route(UPDATE) | is_route(LOGO)), "new_id")
            .withColumn("b", F.from_json("body", body)))
    logo = F.concat(F.lit(LOGO_PREFIX), F.col("b.image"))
    reason = (F.when(~is_json_object(F.col("body")), F.lit("bad_json"))
              .when(is_route(LOGO), F.when(logo.isNull(), F.lit("missing_image")))
              .when(is_route(CREATE) & F.col("new_id").isNull(), F.lit("missing_new_id"))
              .otherwise(F.col("reason")))
    requests = write_table(
        company_requests(sent, True).withColumn("reason", reason).select(
            "request_id", "received_at", "method", "path", "body", "reason", *PROFILE,
            F.when(is_route(CREATE), F.col("new_id")).otherwise(as_long(F.col("b.companyId")))
            .alias("id"), logo.alias("image")), folder, "requests")
    valid = requests.where("reason IS NULL")

    at = F.struct("received_at", "request_id")
    stored = t.company_data
    born = (valid.where(is_route(CREATE)).join(stored, "id", "left_anti")
            .groupBy("id").agg(F.min(at).alias("born")))
    known = stored.select("id", F.lit(None).cast(born.schema["born"].dataType).alias("born"))
    applied = (valid.join(known.unionByName(born), "id")
               .where(F.when(is_route(CREATE), at == F.col("born"))
                      .otherwise(F.col("born").isNull() | (at > F.col("born")))))
    without_effect = requests.join(applied.select("request_id"), "request_id", "left_anti")
    quarantine(without_effect, folder, F.coalesce("reason", F.when(
        is_route(CREATE), F.lit("taken_id")).otherwise(F.lit("unknown_company"))))

    last = applied.groupBy("id").agg(
        F.max_by(F.struct(*PROFILE), F.when(~is_route(LOGO), at)).alias("profile"),
        F.max_by("image", F.when(is_route(LOGO), at)).alias("new_image"),
        F.min(F.when(is_route(CREATE), F.col("received_at"))).alias("registered_at"),
        F.count("*").alias("changes"))
    joined = stored.alias("s").join(last, "id", "full")
    has_profile = F.col("profile").isNotNull()
    columns = {c: F.when(has_profile, F.col(f"profile.{c}")).otherwise(F.col(f"s.{c}"))
               for c in PROFILE}
    columns |= {c: F.coalesce(f"s.{c}", "registered_at") for c in ("created_at", "updated_at")}
    companies = write_table(joined.select("id", *(
        columns[c].alias(c) for c in stored.columns if c != "id")), folder, "company_data")

    logos = t.company_logo
    new = last.where("new_image IS NOT NULL").select(F.col("id").alias("company_id"), "new_image")
    logos = write_table(
        logos.join(new, "company_id", "left")
        .select("company_id", F.coalesce("new_image", "image").alias("image"))
        .unionByName(new.join(logos, "company_id", "left_anti")
                     .withColumnRenamed("new_image", "image")), folder, "company_logo")
    shown = logos.groupBy(F.col("company_id").alias("id")).agg(F.min("image").alias("image"))
    return (companies.join(shown, "id", "left").join(last.select("id", "changes"), "id", "left")
            .select("id", "company_name", "company_email", "reg_no", "company_address",
                    "company_website", "gst_amount", "bill_to_name", "image", "created_at",
                    F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes")))
