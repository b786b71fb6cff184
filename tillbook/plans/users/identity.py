"""User change history and identity resolution across accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lower, posexplode, struct, trim

from tillbook.operators.graph import with_component_aggregates
from tillbook.operators.ordered import scan_groups
from tillbook.operators.ranking import last_per_group, top_per_group
from tillbook.sources.pages import decode_pages

# Columns tracked in the change history, mapped to their source field paths.
TRACKED_COLUMNS = {
    "city": "address.city",
    "title": "company.title",
    "card_type": "bank.cardType",
}


def change_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each user's tracked columns.

    Each version is valid until the next. If a user is missing from a later extraction, their
    latest version stays open.
    """
    values = struct(*(col(path).alias(name) for name, path in TRACKED_COLUMNS.items()))
    records = (
        decode_pages(
            pages, "fetched_at", "page_id", fields=["id", *TRACKED_COLUMNS.values()]
        )
        .filter(col("id").isNotNull())
        .select("id", "fetched_at", "page_id", "position", values.alias("tracked"))
    )
    snapshots = last_per_group(
        records, ["id", "fetched_at"], ["page_id", "position"]
    ).select("id", col("fetched_at").alias("valid_from"), "tracked")
    with_previous = scan_groups(
        snapshots, ["id"], ["valid_from"], number="seen", previous={"before": "tracked"}
    )
    changes = with_previous.filter(~col("tracked").eqNullSafe(col("before"))).drop(
        "seen", "before"
    )
    versions = scan_groups(
        changes,
        ["id"],
        ["valid_from"],
        number="version",
        following={"valid_to": "valid_from"},
    )
    version = col("version").cast("int")
    return versions.select("id", version, "tracked.*", "valid_from", "valid_to")


def duplicate_groups(records: DataFrame, max_users_per_value: int = 50) -> DataFrame:
    """Group accounts into connected components by shared email, phone or card number.

    Values shared by more than ``max_users_per_value`` users are ignored as placeholders. One row
    over the limit is enough to detect them, so each task shuffles at most
    ``max_users_per_value + 1`` rows per value.
    """
    contacts = records.select(
        "id",
        posexplode(array(lower(trim("email")), trim("phone"), trim("bank.cardNumber"))),
    ).toDF("id", "field", "value")
    contact_keys = ["field", "value"]
    contact_window = Window.partitionBy(*contact_keys)
    non_empty_contacts = contacts.filter(col("value") != "")
    edges = (
        top_per_group(
            non_empty_contacts, contact_keys, ["id"], max_users_per_value + 1, "n"
        )
        .withColumns(
            {
                "a": F.min("id").over(contact_window),
                "n": F.max("n").over(contact_window),
            }
        )
        .filter(col("n") <= max_users_per_value)
        .select("a", col("id").alias("b"))
    )
    return with_component_aggregates(
        records.select("id"), "id", edges, group_id=F.min("id"), group_size=count("*")
    )
