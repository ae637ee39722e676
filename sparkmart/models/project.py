"""Models included in the standard warehouse build. Other models are built by dedicated jobs."""

from __future__ import annotations

from sparkmart.models.dimensions import DIM_DOCTOR, DIM_PATIENT, DIM_PRODUCT, DIM_STAGE
from sparkmart.models.facts import FCT_DEAL, FCT_PRESCRIPTION
from sparkmart.models.lookups import COUNTRY_CODES, PRODUCT_CATEGORIES
from sparkmart.models.marts import (
    MRT_COUNTRY_SUMMARY,
    MRT_DEALS_FUNNEL,
    MRT_PATIENT_PRESCRIPTIONS,
)
from sparkmart.models.staging import (
    STG_CONTACTS,
    STG_DEALS,
    STG_OWNERS,
    STG_PRESCRIPTIONS,
    STG_PRODUCTS,
    STG_STAGES,
)

LOOKUPS = (COUNTRY_CODES, PRODUCT_CATEGORIES)
STAGING = (
    STG_CONTACTS,
    STG_DEALS,
    STG_PRESCRIPTIONS,
    STG_OWNERS,
    STG_PRODUCTS,
    STG_STAGES,
)
SILVER = (DIM_PATIENT, DIM_DOCTOR, DIM_STAGE, DIM_PRODUCT, FCT_DEAL, FCT_PRESCRIPTION)
GOLD = (MRT_DEALS_FUNNEL, MRT_PATIENT_PRESCRIPTIONS, MRT_COUNTRY_SUMMARY)
ALL_MODELS = (*LOOKUPS, *STAGING, *SILVER, *GOLD)
