"""Calendar constants and codes for the training programme.

A *fellow* is a trainee, a *centre* (``alc_code``) the site they attend, a *track* their course,
a *cohort* their intake and a *zone* a group of states.
"""

from datetime import date

FIRST_WEEK = 1
LAST_WEEK = 12
WEEKS = range(FIRST_WEEK, LAST_WEEK + 1)
FIRST_DAY = date(2024, 2, 5)
LAST_DAY = date(2024, 4, 28)
LATEST_COHORT = 4

# Sentinel value that centres enter when the week is unknown.
PLACEHOLDER_WEEK = 99

# Sentinel code for records with no centre. Reports never treat it as a real centre.
UNKNOWN_CENTRE = "ALC-UNKNOWN"

ID_PREFIX = "PRG-F"
ID_DIGITS = 8

# The example id on the survey form, which many respondents submit unchanged.
EXAMPLE_ID = "PRG-F00000001"

COMPLETE = "complete"
INCOMPLETE = "incomplete"
CERTIFIED = "certified"
