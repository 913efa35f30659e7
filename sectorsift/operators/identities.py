"""Identity resolution: group the email addresses that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    expr,
    isnotnull,
    substring_index,
)

from sectorsift.common.components import connected_components
from sectorsift.common.joins import lookup_join, skew_join
from sectorsift.common.scratch import checkpoint
from sectorsift.operators.archive import email_occurrences
from sectorsift.operators.mailboxes import find_fragment_pairs

# Mail server subdomains that can be stripped from a domain without changing the mailbox.
MAIL_HOSTS = ("imap", "mail", "mx", "pop", "smtp", "webmail")
# Local parts of role accounts, which do not identify a person.
ROLE_NAMES = (
    "abuse",
    "accounts",
    "admin",
    "administrator",
    "billing",
    "bugs",
    "certs",
    "contact",
    "donotreply",
    "feedback",
    "helpdesk",
    "hostmaster",
    "info",
    "licence",
    "license",
    "mailerdaemon",
    "marketing",
    "newsletter",
    "noreply",
    "notifications",
    "office",
    "packages",
    "postmaster",
    "root",
    "sales",
    "security",
    "service",
    "support",
    "webmaster",
)
# Extensions used to exclude file names that look like addresses, such as `icon@2x.png`.
FILE_EXTENSIONS = ("css", "gif", "gz", "jpeg", "jpg", "js", "png", "svg", "tgz", "webp")
# A single-token name with fewer letters than this may be a first name shared by several colleagues.
DISTINCTIVE_NAME_LETTERS = 6

_UNTAGGED_LOCAL_PART = "substring_index(substring_index(address, '@', 1), '+', 1)"
_DOMAIN = f"regexp_replace(substring_index(address, '@', -1), '^({'|'.join(MAIL_HOSTS)})[0-9]*[.](?=.*[.])', '')"
_NORMALIZED_LOCAL_PART = f"regexp_replace({_UNTAGGED_LOCAL_PART}, '[._-]', '')"
_MAILBOX = f"if({_NORMALIZED_LOCAL_PART} = '', address, concat({_NORMALIZED_LOCAL_PART}, '@', {_DOMAIN}))"


def resolve_identities(
    archive: DataFrame, partner_hits: DataFrame | None = None
) -> DataFrame:
    """Map each distinct address to its `identity`, the same person's most frequent complete, untagged address.

    Addresses are linked transitively by three matching rules:

    - They normalize to the same mailbox after removing `+tags`, the separators `._-` and a mail host prefix.
    - A truncated address always co-occurs with longer addresses of a single mailbox, and is no more frequent.
    - The same personal name, in any token order, occurs at different providers on the same image. A short
      name must also not occur at any provider that is absent from that image.

    Counts are computed per image, so backups of an image do not affect the result. `partner_hits` are treated
    like archive hits, but their images are distinct even if the paths match. Null addresses are ignored.

    `relation` describes how an address relates to its identity: `self`, `variant`, `cut_off` or `other_mailbox`.
    """
    address_counts = checkpoint(
        _get_address_locations(archive, partner_hits).groupBy("path", "address").count()
    )
    addresses = address_counts.groupBy("address").agg(
        count("*").alias("n_images"), F.max("count").alias("n_places")
    )
    mailboxes = (
        addresses.join(
            _resolve_truncated_addresses(address_counts),
            ["address", "n_images"],
            "left",
        )
        .withColumn("is_cut_off", isnotnull("full_mailbox"))
        .withColumn("node", expr(f"if(is_cut_off, full_mailbox, {_MAILBOX})"))
    )
    members = lookup_join(
        mailboxes,
        connected_components(_link_same_name_mailboxes(address_counts)),
        ["node"],
        "left",
    )
    members = checkpoint(members.withColumn("root", coalesce("root", "node")))
    identities = members.groupBy("root").agg(
        expr(
            "min(struct(is_cut_off, contains(address, '+'), -n_places, address, node)) AS best"
        ),
        count("*").alias("n_addresses"),
    )
    relation = """CASE WHEN address = best.address THEN 'self' WHEN is_cut_off THEN 'cut_off'
                       WHEN node = best.node THEN 'variant' ELSE 'other_mailbox' END"""
    return skew_join(members, identities, ["root"]).selectExpr(
        "address",
        "best.address AS identity",
        f"{relation} AS relation",
        "n_addresses",
        "n_images",
    )


def _get_address_locations(
    archive: DataFrame, partner_hits: DataFrame | None
) -> DataFrame:
    """Return the distinct locations of each lowercased address, with `path` prefixed by the source lab."""
    locations = email_occurrences(
        archive, "recursion_prefix", "byte_offset"
    ).withColumn("path", expr("'own:' || path"))
    if partner_hits is not None:
        hits = partner_hits.filter(isnotnull("address"))
        locations = locations.union(
            hits.selectExpr("'partner:' || path", "lower(address)", "''", "byte_offset")
        )
    return locations.distinct()


def _resolve_truncated_addresses(address_counts: DataFrame) -> DataFrame:
    """Map each fragment to the mailbox shared by its longest completions, or to null if they disagree.

    `n_images` counts the images where a completion is at least as frequent as the fragment.
    """
    pairs = checkpoint(find_fragment_pairs(address_counts.drop("count")))
    fragments = pairs.selectExpr("path", "fragment AS address").distinct()
    completions = skew_join(
        pairs.join(fragments, ["path", "address"], "left_anti"),
        address_counts,
        ["path", "address"],
    )
    return (
        skew_join(
            completions,
            address_counts.toDF("path", "fragment", "n_cut"),
            ["path", "fragment"],
        )
        .selectExpr(
            "if(n_cut <= count, path, NULL) AS path",
            "fragment AS address",
            f"{_MAILBOX} AS mailbox",
        )
        .groupBy("address")
        .agg(
            count_distinct("path").alias("n_images"),
            expr("if(min(mailbox) = max(mailbox), min(mailbox), NULL) AS full_mailbox"),
        )
    )


def _link_same_name_mailboxes(address_counts: DataFrame) -> DataFrame:
    """Link each mailbox to the minimum mailbox with the same name and image, avoiding all-pairs edges."""
    is_personal = (
        expr(f"regexp_count({_UNTAGGED_LOCAL_PART}, '[a-z]') > 0")
        & ~expr(f"regexp_replace({_UNTAGGED_LOCAL_PART}, '[^a-z]', '')").isin(
            *ROLE_NAMES
        )
        & ~substring_index("address", ".", -1).isin(*FILE_EXTENSIONS)
    )
    mailboxes = address_counts.filter(is_personal).selectExpr(
        "path",
        f"array_join(array_sort(split({_UNTAGGED_LOCAL_PART}, '[._-]')), '.') AS name",
        f"{_MAILBOX} AS mailbox",
    )
    groups = mailboxes.groupBy("name", "path").agg(
        F.min("mailbox").alias("least"), count_distinct("mailbox").alias("n")
    )
    is_short = f"NOT contains(name, '.') AND regexp_count(name, '[a-z]') < {DISTINCTIVE_NAME_LETTERS}"
    short_name_counts = (
        mailboxes.filter(is_short)
        .groupBy("name")
        .agg(count_distinct("mailbox").alias("n_anywhere"))
    )
    groups = skew_join(
        groups.filter("n > 1"), short_name_counts, ["name"], "left"
    ).filter("n >= coalesce(n_anywhere, 0)")
    return lookup_join(mailboxes, groups, ["name", "path"]).select("least", "mailbox")
