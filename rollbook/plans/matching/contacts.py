"""Record matching on phone numbers and email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import FELLOW_ID
from rollbook.functions.contacts import normalise_email, normalise_phone_or_null
from rollbook.operators.components import connected_components
from rollbook.operators.joins import salted_join, with_group_totals
from rollbook.operators.records import deduplicate_roster
from rollbook.programme import EXAMPLE_ID
from rollbook.schemas import POSITION_COLUMN, ROSTER, SURVEY
from rollbook.sources.tables import read_table, read_tables
from rollbook.workspace import stage, staged

# Above these thresholds, an ID is treated as a placeholder and a contact as generic (e.g. a help
# desk), so neither identifies a person.
MAX_CONTACTS_PER_ID = 10
MAX_IDS_PER_CONTACT = 10


def recover_ids(fellows: DataFrame, survey: DataFrame) -> DataFrame:
    """Recover fellow IDs by phone number for responses with an unmatched ID or the example ID."""
    phones = stage(
        fellows.select("fellow_id", normalise_phone_or_null().alias("phone")), "phones"
    )
    unmatched = salted_join(
        survey.select(POSITION_COLUMN, "fellow_id", "phone_number"),
        phones.select("fellow_id").filter(F.col("fellow_id") != EXAMPLE_ID),
        ["fellow_id"],
        "left_anti",
        spread_by=[POSITION_COLUMN],
    ).select(
        POSITION_COLUMN,
        F.col("fellow_id").alias("given_id"),
        normalise_phone_or_null().alias("phone"),
    )
    phone_lookup = (
        phones.dropna()
        .groupBy("phone")
        .agg(F.count("*").alias("candidates"), F.min(FELLOW_ID.number()).alias("owner"))
    )
    candidate_count = F.col("candidates")
    outcome = (
        F.when(F.isnull("phone"), "no_phone")
        .when(candidate_count == 0, "no_match")
        .when(candidate_count == 1, "recovered")
        .otherwise("ambiguous")
    )
    return (
        salted_join(
            stage(unmatched, "strays"),
            phone_lookup,
            ["phone"],
            "left",
            spread_by=[POSITION_COLUMN],
        )
        .fillna({"candidates": 0})
        .select(
            POSITION_COLUMN,
            "given_id",
            candidate_count,
            F.when(candidate_count == 1, FELLOW_ID.from_number("owner")).alias(
                "recovered_id"
            ),
            outcome.alias("outcome"),
        )
    )


def recover_response_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched survey responses, with a recovered ID where the phone match is unique."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    return recover_ids(deduplicate_roster(roster, ["phone_number"]), survey)


def distinct_contacts(df: DataFrame) -> DataFrame:
    """Return distinct pairs of a valid ID's number (``node``) and a normalised phone or email."""
    return (
        df.filter(FELLOW_ID.is_valid())
        .select(
            FELLOW_ID.number().alias("node"),
            F.explode(F.array(normalise_phone_or_null(), normalise_email())).alias(
                "contact"
            ),
        )
        .dropna(subset="contact")
        .distinct()
    )


def group_ids_by_contact(contacts: DataFrame) -> DataFrame:
    """Collect the IDs for each shared contact into a sorted ``nodes`` array.

    Contacts above ``MAX_IDS_PER_CONTACT`` and IDs above ``MAX_CONTACTS_PER_ID`` are excluded.
    ``contacts`` is the output of :func:`distinct_contacts` and is scanned several times.
    """
    id_counts = contacts.groupBy("contact").count()
    shared_contacts = id_counts.filter(F.col("count").between(2, MAX_IDS_PER_CONTACT))
    eligible_ids = (
        contacts.groupBy("node").count().filter(F.col("count") <= MAX_CONTACTS_PER_ID)
    )
    pairs = salted_join(
        contacts, shared_contacts, ["contact"], "left_semi", spread_by=["node"]
    )
    return (
        salted_join(
            pairs,
            eligible_ids,
            ["node"],
            "left_semi",
            spread_by=["contact"],
            sized_like=contacts,
        )
        .groupBy("contact")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .filter(F.size("nodes") > 1)
    )


def cluster_by_contacts(survey: DataFrame) -> DataFrame:
    """Cluster IDs into connected components by shared contact, each labelled by its lowest ID."""
    with staged(distinct_contacts(survey), "contacts") as contacts:
        edge_columns = F.array_min("nodes").alias("node_a"), F.explode("nodes").alias(
            "node_b"
        )
        components = connected_components(
            group_ids_by_contact(contacts).select(*edge_columns)
        )
    clusters = with_group_totals(
        components,
        ["component"],
        F.min("node").alias("lowest"),
        F.count("*").alias("cluster_size"),
        spread_by=["node"],
    )
    return clusters.select(
        FELLOW_ID.from_number("node").alias("fellow_id"),
        FELLOW_ID.from_number("lowest").alias("cluster_id"),
        "cluster_size",
    )


def shared_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of IDs in the survey that may be duplicate registrations of one person."""
    return cluster_by_contacts(read_table(spark, data_dir, SURVEY))
