"""The bidder's parameter documents: serialising, reading back, checking and
promoting them.

A document is a JSON array of campaigns, each with line items, each with
creatives (creative_id, alpha, beta), a default prior and epsilon. It is read
level by level, so an element that is no object costs only itself; checks are
higher-order functions over the parsed array, evaluated per document row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_TRAFFIC_BODY = "[{}]"


def campaign_json(doc: DataFrame) -> DataFrame:
    """Each bidder_document row as its JSON object text."""
    return doc.select(
        "site",
        "campaign_id",
        F.to_json(F.struct("campaign_id", "line_items"), {"ignoreNullFields": "false"}).alias("campaign_json"),
    )


def document_bodies(doc: DataFrame, gate: DataFrame, published_name: str) -> DataFrame:
    """One body per gated site: the JSON array of its campaigns sorted by id.

    A site without recent traffic gets '[{}]'; a site with traffic but no
    eligible creative gets '[]'. A body is one document per site by design;
    its size follows the site's catalogue of eligible creatives.
    """
    per_site = campaign_json(doc).groupBy("site").agg(
        F.array_sort(F.collect_list(F.struct("campaign_id", "campaign_json"))).alias("_c")
    )
    joined = gate.join(per_site, "site", "left")
    body = F.concat(F.lit("["), F.array_join(F.transform("_c", lambda c: c.getField("campaign_json")), ","), F.lit("]"))
    return joined.select(
        "site",
        F.lit(published_name).alias("artifact_name"),
        F.when(~F.col("has_traffic"), F.lit(NO_TRAFFIC_BODY))
        .when(F.col("_c").isNull(), F.lit("[]"))
        .otherwise(body)
        .alias("body"),
    )


def is_json_array(body: F.Column) -> F.Column:
    """Whether a text is one JSON array with nothing after it.

    Spark's JSON functions ignore what follows the first value. Inside an outer
    array and an outer object, more text is an error in at least one of them.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"a":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object & F.json_array_length(body).isNotNull(), F.lit(False))


# Values are read as text, so that an id or parameter written as text counts like a number.
CAMPAIGN = "campaign_id string, line_items string"
LINE_ITEM = "line_item string, creatives string, default string, epsilon string"
CREATIVE = "creative_id string, alpha string, beta string"
PRIOR = "alpha string, beta string"


def json_objects(text: F.Column, fields: str) -> F.Column:
    """The objects of a JSON array with ``fields`` as texts; elements of other kinds are left out."""
    elements = F.filter(F.from_json(text, "array<string>"), lambda x: F.ltrim(x).startswith("{"))
    return F.transform(elements, lambda x: F.from_json(x, fields))


def read_parameters(published: DataFrame) -> DataFrame:
    """Flat rows: one per creative of each line item of each campaign of each document."""
    document = ["artifact_id", "env", "site", "version"]
    whole = published.where(is_json_array(F.col("body")))
    campaigns = whole.select(*document, F.explode(json_objects(F.col("body"), CAMPAIGN)).alias("c"))
    line_items = campaigns.select(*document, "c.campaign_id", F.explode(json_objects(F.col("c.line_items"), LINE_ITEM)).alias("li"))
    creatives = line_items.select(
        *document,
        "campaign_id",
        "li.*",
        F.from_json("li.default", PRIOR).alias("prior"),
        F.explode_outer(json_objects(F.col("li.creatives"), CREATIVE)).alias("cr"),
    )
    whole_number = lambda column: F.trim(F.col(column)).try_cast("bigint")
    number = lambda column: F.trim(F.col(column)).try_cast("double")
    return creatives.select(
        *document,
        whole_number("campaign_id").alias("campaign_id"),
        whole_number("line_item").alias("line_item"),
        whole_number("cr.creative_id").alias("creative_id"),
        number("cr.alpha").alias("alpha"),
        number("cr.beta").alias("beta"),
        number("prior.alpha").alias("default_alpha"),
        number("prior.beta").alias("default_beta"),
        number("epsilon").alias("epsilon"),
    )


def document_checks(published: DataFrame) -> DataFrame:
    """Per document: parses, and flags for each known malformed shape."""
    parses = is_json_array(F.col("body"))
    campaigns = F.when(parses, json_objects(F.col("body"), CAMPAIGN))
    with_doc = published.select("artifact_id", "site", "env", parses.alias("parses"), campaigns.alias("doc"))
    ids = F.filter(F.transform("doc", lambda c: c["campaign_id"]), lambda x: x.isNotNull())
    none = F.array().cast(f"array<struct<{', '.join(f.replace(' ', ': ', 1) for f in LINE_ITEM.split(', '))}>>")
    line_items = F.flatten(F.transform("doc", lambda c: F.coalesce(json_objects(c["line_items"], LINE_ITEM), none)))
    with_items = with_doc.select("*", ids.alias("ids"), line_items.alias("line_items"))

    def not_positive(x: F.Column) -> F.Column:
        """A value that is there and isn't a number above 0."""
        return x.isNotNull() & ~F.coalesce(F.trim(x).try_cast("double") > 0, F.lit(False))

    def bad(prior: F.Column) -> F.Column:
        return F.coalesce(not_positive(prior["alpha"]) | not_positive(prior["beta"]), F.lit(False))

    creatives = lambda li: json_objects(li["creatives"], CREATIVE)
    flags = {
        "empty": F.size("ids") == 0,
        "duplicate_campaign": F.size(F.array_distinct("ids")) < F.size("ids"),
        "bad_param": F.exists(
            "line_items", lambda li: F.coalesce(F.exists(creatives(li), bad), F.lit(False)) | bad(F.from_json(li["default"], PRIOR))
        ),
        "missing_default": F.exists("line_items", lambda li: li["default"].isNull()),
        "no_creatives": F.exists("line_items", lambda li: F.coalesce(F.size(creatives(li)) <= 0, F.lit(True))),
    }
    out = with_items.select(
        "artifact_id",
        "site",
        "env",
        "parses",
        *[F.coalesce(F.col("parses") & expr, F.lit(False)).alias(name) for name, expr in flags.items()],
        F.when(F.col("parses"), F.size("ids")).otherwise(F.lit(0)).cast("bigint").alias("n_campaigns"),
    )
    ok = F.col("parses")
    for name in flags:
        ok = ok & ~F.col(name)
    return out.select(*out.columns[:9], ok.alias("ok"), "n_campaigns")


def newest_documents(published: DataFrame, env: str) -> DataFrame:
    """Per site, the parsable document of ``env`` with the greatest (version, published_at, artifact_id).

    Taken with a max over a struct, a partial aggregate, rather than a sort per site.
    """
    candidates = published.where((F.col("env") == F.lit(env)) & is_json_array(F.col("body")))
    newest = candidates.groupBy("site").agg(F.max(F.struct("version", "published_at", "artifact_id", "body")).alias("n"))
    return newest.select("site", F.lit(env).alias("env"), "n.*")


def promote(published: DataFrame, from_env: str = "test", to_env: str = "prod", artifact_name: str = "ctr_beta_parameters") -> DataFrame:
    """Per site, the newest parsable ``from_env`` document re-labelled for ``to_env``."""
    return newest_documents(published, from_env).select(
        "site",
        F.col("artifact_id").alias("source_artifact_id"),
        F.lit(to_env).alias("env"),
        F.lit(f"{to_env}_{artifact_name}").alias("artifact_name"),
        "body",
    )


def promotion_preview(published: DataFrame, from_env: str = "test", to_env: str = "prod") -> DataFrame:
    """What :func:`promote` would change: each creative's and each default's parameters on both sides.

    Defaults have a null ``creative_id``. Both documents meet in one
    aggregation over their entries.
    """
    tested = newest_documents(published, from_env)
    current = newest_documents(published, to_env).join(tested.select("site"), "site", "left_semi")
    rows = read_parameters(tested.unionByName(current)).where(
        F.col("campaign_id").isNotNull() & F.col("line_item").isNotNull()
    )

    def entries(creative_id: F.Column, alpha: str, beta: str) -> DataFrame:
        return rows.select(
            "site", "env", "campaign_id", F.col("line_item").alias("line_item_id"),
            creative_id.cast("bigint").alias("creative_id"), F.col(alpha).alias("alpha"), F.col(beta).alias("beta"),
        )

    creatives = entries(F.col("creative_id"), "alpha", "beta").where(F.col("creative_id").isNotNull())
    defaults = entries(F.lit(None), "default_alpha", "default_beta").where(F.coalesce("alpha", "beta").isNotNull())

    def side(env: str) -> F.Column:
        return F.max(F.when(F.col("env") == env, F.struct("alpha", "beta")))

    key = ["site", "campaign_id", "line_item_id", "creative_id"]
    both = creatives.unionByName(defaults).groupBy(*key).agg(side(from_env).alias("test"), side(to_env).alias("prod"))
    change = (
        F.when(F.col("prod").isNull(), "added")
        .when(F.col("test").isNull(), "removed")
        .when(F.col("test").eqNullSafe(F.col("prod")), "same")
        .otherwise("changed")
    )
    values = [F.col(f"{env}.{name}").alias(f"{env}_{name}") for env in ("test", "prod") for name in ("alpha", "beta")]
    return both.select(*key, change.alias("change"), *values)
