"""Table layouts and the required-field lists of the three datasets."""

from __future__ import annotations

# Required fields per dataset, in the order rejections name them.
# Each entry is (field, is_text): text fields must also differ from ''.
CLAIM_FIELDS = [
    ("id", True),
    ("npi", True),
    ("ndc", True),
    ("price", True),
    ("quantity", False),
    ("timestamp", False),
]
REVERT_FIELDS = [("id", True), ("claim_id", True), ("timestamp", False)]
PHARMACY_FIELDS = [("chain", True), ("npi", True)]

REQUIRED = {
    "claims": CLAIM_FIELDS,
    "reverts": REVERT_FIELDS,
    "pharmacies": PHARMACY_FIELDS,
}

# Columns of the received tables, in stored order.
CLAIMS_COLUMNS = ["id", "npi", "ndc", "price", "quantity", "timestamp", "loaded_at", "src_file"]
REVERTS_COLUMNS = ["id", "claim_id", "timestamp", "loaded_at", "src_file"]
PHARMACIES_COLUMNS = ["chain", "npi"]

CLAIMS_SCHEMA = (
    "id string, npi string, ndc string, price string, quantity double, "
    "timestamp timestamp_ntz, loaded_at timestamp_ntz, src_file string"
)
REVERTS_SCHEMA = (
    "id string, claim_id string, timestamp timestamp_ntz, loaded_at timestamp_ntz, src_file string"
)
PHARMACIES_SCHEMA = "chain string, npi string"
LANDING_SCHEMA = "path string, modified_at timestamp_ntz, content string"
