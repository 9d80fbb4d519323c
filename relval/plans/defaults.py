"""Default processing periods for jobs."""

# The year whose pairs are screened.
SCREEN_YEAR = 2021
# The first year of a backfill, which ends with SCREEN_YEAR.
FIRST_YEAR = 2019
# The year for which the dependence graph approves pairs, i.e. the year they would be traded.
GRAPH_YEAR = SCREEN_YEAR + 1
