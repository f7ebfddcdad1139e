"""Entity resolution and fuzzy matching for IDs, states, people and employers."""

from rollbook.plans.matching.contacts import (
    recover_response_ids,
    shared_contact_clusters,
)
from rollbook.plans.matching.linkage import fellow_record_linkage
from rollbook.plans.matching.spellings import (
    employer_name_groups,
    similar_fellow_pairs,
    state_typo_repair,
)

__all__ = [
    "employer_name_groups",
    "fellow_record_linkage",
    "recover_response_ids",
    "shared_contact_clusters",
    "similar_fellow_pairs",
    "state_typo_repair",
]
