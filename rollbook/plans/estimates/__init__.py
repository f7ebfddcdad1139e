"""Estimates and models: sketches, survey weights, risk, segments, forecasts and recommendations."""

from rollbook.plans.estimates.centre_effects import adjusted_centre_effects
from rollbook.plans.estimates.forecast import attendance_forecast
from rollbook.plans.estimates.raking import survey_raking_weights
from rollbook.plans.estimates.recommendations import employer_recommendations
from rollbook.plans.estimates.risk_model import non_completion_model
from rollbook.plans.estimates.segments import engagement_segments
from rollbook.plans.estimates.sketches import (
    approx_responder_reach,
    approx_response_delays,
    frequent_survey_values,
)

__all__ = [
    "adjusted_centre_effects",
    "approx_responder_reach",
    "approx_response_delays",
    "attendance_forecast",
    "employer_recommendations",
    "engagement_segments",
    "frequent_survey_values",
    "non_completion_model",
    "survey_raking_weights",
]
