"""Extract sitelinks from entity JSON in dump lines and stored entity service responses.

Documents are parsed one level at a time, with nested values kept as raw JSON. A malformed entry
is therefore dropped on its own, whereas a single nested schema would also lose its siblings.
A JSON string is never treated as an object, even if it contains a serialized one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.functions.text import prevent_inlining, spaces_to_underscores

# A Wikipedia site id is the language code followed by this suffix.
SITE_SUFFIX = "wiki"

# Leaf fields are variants so that numbers and objects are not coerced to strings.
RESPONSE_SCHEMA = "struct<entities: string>"
ENTITY_SCHEMA = "struct<id: variant, sitelinks: string>"
SITELINK_SCHEMA = "struct<title: variant>"
MEMBERS_SCHEMA = "map<string, string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse `id` and raw `sitelinks` from each line's `body`; `id` is null for rejected lines.

    A dump is a JSON array with one entity per line. The enclosing bracket lines are skipped.
    """
    json_text = F.regexp_replace("body", r",\s*\z", "")
    sitelinks = _null_if_string(F.col("entity.sitelinks"), json_text, "sitelinks")
    return (
        lines.filter(~F.col("body").isin("[", "]"))
        .withColumn(
            "entity", prevent_inlining(_parse_strict_json(json_text, ENTITY_SCHEMA))
        )
        .withColumns(
            {"id": _variant_as_string(F.col("entity.id")), "sitelinks": sitelinks}
        )
        .drop("entity")
    )


def entity_sitelinks(entities: DataFrame) -> DataFrame:
    """Return the distinct (`id`, `lang`, `title`) rows from the accepted lines of a parsed dump."""
    lang = F.regexp_extract("site", rf"(?s)\A(.+){SITE_SUFFIX}\z", 1)
    return (
        entities.filter("id IS NOT NULL")
        .select(
            "id",
            F.inline(_parse_object_members(F.col("sitelinks"))).alias("site", "link"),
        )
        .select(
            "id",
            lang.alias("lang"),
            prevent_inlining(_extract_title(F.col("link"))).alias("title"),
        )
        .filter("lang != '' AND title != ''")
        .distinct()
    )


def extract_response_titles(responses: DataFrame, lang: str) -> DataFrame:
    """Extract the (`id`, `title`) pairs for one language from stored responses.

    `n_responses` counts the responses containing a pair, and `last_seen` is their latest `as_of`.
    """

    def extract_id_and_title(entry: Column) -> Column:
        entity, site = entry["value"], lang + SITE_SUFFIX
        sitelinks = _null_if_string(
            _extract_json_field(entity, "sitelinks", "string"), entity, "sitelinks"
        )
        sitelink = _null_if_string(
            _extract_json_field(sitelinks, site, "string"), sitelinks, site
        )
        return F.struct(
            entry["key"].alias("id"), _extract_title(sitelink).alias("title")
        )

    body = F.col("body")
    entities = _null_if_string(
        _parse_strict_json(body, RESPONSE_SCHEMA)["entities"], body, "entities"
    )
    pairs = F.transform(_parse_object_members(F.col("entities")), extract_id_and_title)
    return (
        responses.select("as_of", prevent_inlining(entities).alias("entities"))
        .select("as_of", F.inline(F.array_distinct(pairs)))
        .filter("title IS NOT NULL")
        .groupBy("id", "title")
        .agg(F.expr("count(*) AS n_responses"), F.expr("max(as_of) AS last_seen"))
    )


def _parse_strict_json(json_text: Column, schema: str) -> Column:
    """Parse a single JSON object, returning null if it is malformed or has trailing content.

    `from_json` stops after the first value, so wrap the input in an array to force a full parse.
    """
    wrapped = F.concat(F.lit("["), json_text, F.lit(",null]"))
    documents = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        F.array(documents), lambda docs: (F.size(docs) == 2) & docs[1].isNull()
    )
    return F.get(F.get(validated, 0), 0)


def _parse_object_members(json_text: Column) -> Column:
    """Parse a JSON object into (`key`, raw `value`) entries, replacing string values with null."""

    def nullify_string_value(member: Column, variant: Column) -> Column:
        return member.withField(
            "value", F.when(_variant_as_string(variant).isNull(), member["value"])
        )

    variants = F.when(
        _has_escapes(json_text),
        F.map_values(F.from_json(json_text, "map<string, variant>")),
    )
    members = F.map_entries(F.from_json(json_text, MEMBERS_SCHEMA))
    return F.zip_with(members, F.coalesce(variants, F.array()), nullify_string_value)


def _null_if_string(value: Column, json_text: Column, field: str) -> Column:
    """Return `value`, taken from `field` of `json_text`, or null if that field is a JSON string."""
    return F.when(
        ~_has_escapes(json_text)
        | _variant_as_string(_extract_json_field(json_text, field, "variant")).isNull(),
        value,
    )


def _has_escapes(json_text: Column) -> Column:
    """Check whether the JSON text contains escaped quotes.

    Without them, no string can encode a non-empty object, so the type check can be skipped.
    """
    return json_text.contains('\\"') | json_text.contains("\\u0022")


def _extract_json_field(json_text: Column, field: str, data_type: str) -> Column:
    return F.from_json(json_text, f"struct<`{field}`: {data_type}>")[field]


def _variant_as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _extract_title(sitelink: Column) -> Column:
    return spaces_to_underscores(
        _variant_as_string(F.from_json(sitelink, SITELINK_SCHEMA)["title"])
    )
