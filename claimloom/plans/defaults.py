"""Defaults for the named plans: the tracked drug and the candidate slices it is compared with."""

from claimloom.operators.slices import Slice
from claimloom.schema import DRUG, SPECIALTY, STATE

TRACKED_SLICE = Slice(DRUG, "Semaglutide")
TRACKED_DRUG = TRACKED_SLICE.value.upper()

# Row count of the tracked slice in the national release.
EXPECTED_ROWS = 210_621

# Three drugs, two specialties and a state, exactly as they appear in the source.
CANDIDATE_SLICES = (
    TRACKED_SLICE,
    Slice(DRUG, "Oxycodone Hcl"),
    Slice(DRUG, "Insulin Glargine,hum.Rec.Anlog"),
    Slice(SPECIALTY, "Internal Medicine"),
    Slice(SPECIALTY, "Endocrinology"),
    Slice(STATE, "MD"),
)
