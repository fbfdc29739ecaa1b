"""JSON documents of the target tables: emergency contacts, the user_info
profile document, the application's repayment plan and the product schemes.

Contacts arrive as JSON text in two shapes (``[name, relation, phone]`` tuples
or objects with three aliases per field). They are parsed as ``variant`` so that
both shapes, and junk, are read by built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions.columns import blank_to_null, col, null_long, null_str
from ledgerline.operators.tokens import tokenize_ranked

JSON_OPTIONS = {"ignoreNullFields": "false"}



def to_json_keep_nulls(c: Column) -> Column:
    return F.to_json(c, JSON_OPTIONS)


def contact_items(text: Column | str) -> Column:
    """The contact list as ``array<variant>``; NULL when the text is not a JSON array."""
    t = F.trim(col(text))
    parsed = F.when(t.startswith("[") | t.startswith("{"), F.try_parse_json(t))
    return parsed.try_cast("array<variant>")


def _vget(e: str, path: str) -> Column:
    return F.expr(f"try_variant_get({e}, '{path}', 'string')")


def explode_contacts(df: DataFrame, key: list, text: str) -> DataFrame:
    """One row per usable contact entry: ``key``, ``pos``, ``name``, ``relation``, ``phone``.

    Tuples need at least three items; objects resolve the name, relation and
    phone aliases. Other items are skipped.
    """
    items = df.select(*key, F.posexplode(contact_items(text)).alias("pos", "item"))
    kind = F.expr("schema_of_variant(item)")
    is_tuple = kind.startswith("ARRAY") & (F.size(F.expr("try_cast(item as array<variant>)")) >= 3)
    is_object = kind.startswith("OBJECT")

    def first_truthy(*paths):
        return F.coalesce(*[F.nullif(_vget("item", p), F.lit("")) for p in paths])

    def first_present(*paths):
        return F.coalesce(*[_vget("item", p) for p in paths])

    name = F.when(is_tuple, _vget("item", "$[0]")).when(
        is_object, first_truthy("$.name", "$.contactName", "$.contact_name"))
    relation = F.when(is_tuple, _vget("item", "$[1]")).when(
        is_object, first_present("$.relation", "$.contactRelationship", "$.contact_relationship"))
    phone = F.when(is_tuple, _vget("item", "$[2]")).when(
        is_object, first_truthy("$.mobile", "$.contactNumber", "$.contact_number"))
    return (items.where(is_tuple | is_object)
            .select(*key, "pos", blank_to_null(name).alias("name"), relation.alias("relation"),
                    F.trim(phone).alias("phone")))


def contact_documents(profiles: DataFrame, key: list, text: str, vault: DataFrame | None,
                      out: str = "emergency_contacts", every_profile: bool = True) -> DataFrame:
    """``key`` + ``out``: ``array<struct<name, mobile, relation>>`` with phone tokens.

    A contact whose phone has no token keeps a NULL mobile; a profile with no
    usable entry gets one all-NULL entry. Grouping is per profile, whose list
    is small and bounded by the source column width. With
    ``every_profile=False`` only profiles with a usable entry are returned, for
    callers that left-join the lists and supply the empty one themselves (this
    saves reading the profiles a second time).
    """
    entries = explode_contacts(profiles, key, text)
    if vault is not None:
        entries = tokenize_ranked(entries, "phone", vault, key + ["pos"], out="mobile")
        entries = entries.withColumn("mobile", F.when(F.length(F.col("phone")) > 0, F.col("mobile")))
    else:
        entries = entries.withColumn("mobile", blank_to_null("phone"))
    grouped = entries.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("pos", "name", "mobile", "relation"))).alias("_c")
    )
    docs = grouped.select(*key, F.transform("_c", lambda e: F.struct(
        e["name"].alias("name"), e["mobile"].alias("mobile"), e["relation"].alias("relation"))).alias(out))
    if not every_profile:
        return docs
    empty = F.array(F.struct(null_str().alias("name"), null_str().alias("mobile"), null_str().alias("relation")))
    base = profiles.select(*key).distinct()
    return base.join(docs, on=key, how="left").withColumn(out, F.coalesce(F.col(out), empty))


def profile_document(p: dict) -> Column:
    """The 26-key user_info document from columns named in ``p``; absent facts are explicit nulls.

    ``p`` maps document fields to Columns (cleaned text, codes, the contact
    array, registration time, tenant, channel).
    """
    def g(k, default=null_str()):
        return p.get(k, default)

    doc = F.struct(
        g("full_name").alias("full_name"),
        g("email").alias("email"),
        g("birthday").alias("birthday"),
        g("gender", null_long()).alias("gender"),
        null_str().alias("id_card"),
        null_str().alias("live_image"),
        null_str().alias("face_similarity"),
        F.struct(
            g("province").alias("province"),
            g("city").alias("city"),
            null_str().alias("district"),
            null_str().alias("village"),
            g("detail").alias("detail"),
        ).alias("address"),
        g("company").alias("company"),
        g("education", null_long()).alias("education"),
        null_str().alias("loan_purpose"),
        g("marital", null_long()).alias("marital"),
        null_str().alias("job_type"),
        g("profession").alias("profession"),
        null_str().alias("religion"),
        g("salary").alias("salary"),
        g("emergency_contacts").alias("emergency_contacts"),
        g("registration_ip").alias("registration_ip"),
        g("registration_time", null_long()).alias("registration_time"),
        g("children_num", null_long()).alias("children_num"),
        g("pay_cycle", null_long()).alias("pay_cycle"),
        g("salary_day", null_long()).alias("salary_day"),
        F.struct(
            null_long().alias("survey_loan_cnt"),
            null_long().alias("survey_outstanding_cnt"),
            null_long().alias("survey_overdue_max_days"),
            null_long().alias("survey_overdue_6m"),
            null_long().alias("survey_loan_amt_total"),
        ).alias("survey"),
        F.struct(
            g("app_name").alias("name"),
            g("app_id").alias("app_id"),
            null_str().alias("version"),
        ).alias("app"),
        g("install_source").alias("install_source"),
        null_long().alias("credit_limit"),
    )
    return to_json_keep_nulls(doc)


def repayment_plan_document(disbursed: Column, admin_fee: Column, total: Column, term: Column,
                            start: Column | None, due: Column | None) -> Column:
    """The application's 14-key repayment plan (12 keys when no dates are given)."""
    z = F.lit(0).cast("long")
    fields = [
        F.lit(0).alias("roll_sequence"),
        F.lit(1).alias("period"),
        F.coalesce(disbursed, z).alias("principal"),
        F.coalesce(disbursed, z).alias("disbursed_amount"),
        F.lit(0).alias("interest"),
        F.coalesce(admin_fee, z).alias("admin_fee"),
        F.lit(0).alias("service_fee"),
        F.lit(0).alias("tax_fee"),
        F.lit(0).alias("reduction_amount"),
        F.coalesce(total, z).alias("total_amount"),
        F.coalesce(term.cast("long"), z).alias("term"),
    ]
    if start is not None:
        fields += [F.coalesce(start, z).alias("start_date"), F.coalesce(due, z).alias("due_date")]
    fields.append(F.lit(0).alias("roll_allowed"))
    return to_json_keep_nulls(F.struct(*fields))


def schemes_document(credit_amount: Column, scheme_id: str = config.SCHEME_ID) -> Column:
    """``[{"schemeId": …, "amountRange": [credit_amount]}]``."""
    return F.to_json(F.array(F.struct(F.lit(scheme_id).alias("schemeId"),
                                      F.array(credit_amount).alias("amountRange"))), JSON_OPTIONS)


def scheme_param_document(scheme_id: str = config.SCHEME_ID) -> Column:
    """The stream profile's product_scheme_param object."""
    return F.to_json(F.struct(F.lit(scheme_id).alias("schemeId")))


# ------------------------------------------------------------------ tokenising stored documents

# A contact value is phone-like with a "+", "0" or "234" prefix, or when it is 7 to 16 digits.
PHONE_LIKE = r"^(\+|0|234)|^[0-9]{7,16}$"
# The contact list written for missing or unreadable input.
EMPTY_CONTACTS = '[{"name":null,"mobile":null,"relation":null}]'


def looks_like_phone(c: Column | str) -> Column:
    return F.coalesce(F.trim(col(c)).rlike(PHONE_LIKE), F.lit(False))


def _phone_tokens(entries: DataFrame, phone: str, vault: DataFrame | None, out: str) -> DataFrame:
    """``out``: the ``mobile`` token of a phone-like value in its ``+234`` form; NULL
    for a miss (plain text never stays in a tokenised field)."""
    from ledgerline.functions.columns import normalize_phone
    from ledgerline.operators.tokens import lookup_token
    e = entries.withColumn("_tp", F.when(looks_like_phone(phone), normalize_phone(phone)))
    if vault is None:
        return e.withColumnRenamed("_tp", out)
    return lookup_token(e, "_tp", vault, config.VT_MOBILE, out).drop("_tp")


def tokenize_documents(df: DataFrame, key: list, text: str, vault: DataFrame | None,
                       out: str = "document") -> DataFrame:
    """Replace the phones held in stored contact documents by vault tokens.

    ``text`` holds one of: a source contact list (tuples, or objects with the
    field aliases) which is formatted into ``[{name, mobile, relation}]`` with
    tokens; an already formatted object list, whose phone-like ``mobile``
    values are tokenised in place (other values and fields stay as they are);
    or a profile document whose ``emergency_contacts`` list is tokenised the
    same way. NULL, blank, ``null`` or unreadable text gives the one-entry
    empty list. A phone with no token becomes JSON null.

    Each document is exploded into its contacts, the phones are looked up with
    one vault join, and the contacts are regrouped per document (``key`` must
    identify a row); a document's list is bounded by its text.
    """
    t = F.trim(col(text))
    named = t.contains('"mobile"') | t.contains('"name"')
    kind = (F.when(t.isNull() | (t == "") | (F.lower(t) == "null"), F.lit("empty"))
            .when(t.startswith("[") & (t.startswith("[[") | ~named), F.lit("source"))
            .when(t.startswith("["), F.lit("objects"))
            .when(t.startswith("{"), F.lit("profile"))
            .otherwise(F.lit("empty")))
    base = df.select(*key, t.alias("_text"), kind.alias("_kind"))
    listed = (F.when(F.col("_kind") == "objects", F.expr("try_variant_get(try_parse_json(_text), '$', 'array<variant>')"))
              .when(F.col("_kind") == "profile",
                    F.expr("try_variant_get(try_parse_json(_text), '$.emergency_contacts', 'array<variant>')")))
    base = base.withColumn("_list", listed).withColumn("_doc", F.when(
        F.col("_kind") == "profile", F.expr("try_variant_get(try_parse_json(_text), '$', 'map<string,variant>')")))

    # formatted lists: tokenise each object's mobile in place
    items = base.where(F.col("_list").isNotNull()).select(*key, F.posexplode("_list").alias("_pos", "_item"))
    items = items.withColumn("_obj", F.expr("try_variant_get(_item, '$', 'map<string,variant>')")) \
        .withColumn("_mobile", F.expr("try_variant_get(_item, '$.mobile', 'string')"))
    items = _phone_tokens(items, "_mobile", vault, "_tok")
    replaced = F.expr("to_json(transform_values(_obj, (k, v) -> "
                      "CASE WHEN k = 'mobile' THEN cast(_tok AS variant) ELSE v END))")
    item_json = F.when(F.col("_obj").isNotNull() & looks_like_phone("_mobile"), replaced) \
        .otherwise(F.to_json("_item"))
    lists = (items.select(*key, F.struct("_pos", item_json.alias("j")).alias("_e"))
             .groupBy(*key).agg(F.array_sort(F.collect_list("_e")).alias("_es"))
             .select(*key, F.concat(F.lit("["), F.array_join(F.transform("_es", lambda e: e["j"]), ","), F.lit("]"))
                     .alias("_tokenised")))

    # source lists: format and tokenise
    entries = explode_contacts(base.where(F.col("_kind") == "source"), key, "_text")
    entries = _phone_tokens(entries, "phone", vault, "mobile")
    formatted = (entries.groupBy(*key)
                 .agg(F.array_sort(F.collect_list(F.struct("pos", "name", "mobile", "relation"))).alias("_c"))
                 .select(*key, to_json_keep_nulls(F.transform("_c", lambda e: F.struct(
                     e["name"].alias("name"), e["mobile"].alias("mobile"), e["relation"].alias("relation"))))
                     .alias("_formatted")))

    j = base.join(lists, on=key, how="left").join(formatted, on=key, how="left")
    new_list = F.coalesce(F.col("_tokenised"), F.when(F.size("_list") == 0, F.lit("[]")))
    profile = F.expr("to_json(transform_values(_doc, (k, v) -> "
                     "CASE WHEN k = 'emergency_contacts' THEN parse_json(_new_list) ELSE v END))")
    document = (F.when(F.col("_kind") == "source", F.coalesce(F.col("_formatted"), F.lit(EMPTY_CONTACTS)))
                .when(F.col("_kind") == "objects", F.coalesce(F.col("_new_list"), F.col("_text")))
                .when((F.col("_kind") == "profile") & F.col("_new_list").isNotNull() & F.col("_doc").isNotNull(), profile)
                .when(F.col("_kind") == "profile", F.col("_text"))
                .otherwise(F.lit(EMPTY_CONTACTS)))
    return j.withColumn("_new_list", new_list).select(*key, document.alias(out))
