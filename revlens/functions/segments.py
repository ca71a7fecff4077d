"""Reviewer segments from rating and sentiment label, and their engagement actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHAMPIONS = "Champions"
LOYAL = "Loyal Advocates"
NEUTRAL = "Neutral Users"
AT_RISK = "At-Risk Users"
CHURNED = "Churned Users"

# Recommended engagement action per segment.
SEGMENT_ACTIONS = {
    CHAMPIONS: "Ask for App Store reviews. Offer beta access. They are your best advocates.",
    LOYAL: "Send thank-you messages. Offer loyalty rewards.",
    NEUTRAL: "Survey them. Find what would make them love the app.",
    AT_RISK: "Proactive outreach. Offer support. Address their complaint.",
    CHURNED: "Win-back campaign. Fix their reported issue. Direct support contact.",
}


def segment(rating: Column, label: Column) -> Column:
    """Champions (5), Churned (1), Loyal (4, positive), At-Risk (2, negative), else Neutral."""
    return (
        F.when(rating == 5, CHAMPIONS)
        .when(rating == 1, CHURNED)
        .when((rating == 4) & (label == "positive"), LOYAL)
        .when((rating == 2) & (label == "negative"), AT_RISK)
        .otherwise(NEUTRAL)
    )


def segment_action(seg: Column) -> Column:
    """The engagement action of a segment."""
    pairs = []
    for k, v in SEGMENT_ACTIONS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), seg)
