"""Record layout of a network connection record.

A delivered record has 42 comma-separated fields: field 0 and fields 4-40 are
numeric, fields 1-3 are symbolic, and field 41 is the label. The 38 numeric
fields, in field order, form the feature vector (positions 0-37).
"""

from __future__ import annotations

# The 42 field names of a connection record, in field order (classic 42-field layout).
FIELD_NAMES = (
    "duration",
    "protocol_type",
    "service",
    "flag",
    "src_bytes",
    "dst_bytes",
    "land",
    "wrong_fragment",
    "urgent",
    "hot",
    "num_failed_logins",
    "logged_in",
    "num_compromised",
    "root_shell",
    "su_attempted",
    "num_root",
    "num_file_creations",
    "num_shells",
    "num_access_files",
    "num_outbound_cmds",
    "is_host_login",
    "is_guest_login",
    "count",
    "srv_count",
    "serror_rate",
    "srv_serror_rate",
    "rerror_rate",
    "srv_rerror_rate",
    "same_srv_rate",
    "diff_srv_rate",
    "srv_diff_host_rate",
    "dst_host_count",
    "dst_host_srv_count",
    "dst_host_same_srv_rate",
    "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate",
    "dst_host_srv_serror_rate",
    "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
    "label",
)

# Field indexes of the three symbolic fields, which are dropped without encoding.
CATEGORICAL_FIELDS = (1, 2, 3)
LABEL_FIELD = 41
N_FIELDS = len(FIELD_NAMES)

CATEGORICAL_NAMES = tuple(FIELD_NAMES[i] for i in CATEGORICAL_FIELDS)
FEATURE_FIELDS = tuple(i for i in range(N_FIELDS) if i not in CATEGORICAL_FIELDS and i != LABEL_FIELD)
FEATURE_NAMES = tuple(FIELD_NAMES[i] for i in FEATURE_FIELDS)
WIDTH = len(FEATURE_NAMES)

# The label of clean traffic, compared exactly (case, dot and spaces count).
NORMAL_LABEL = "normal."

# Rank of the baseline score taken as the outlier threshold.
DEFAULT_TOP_N = 2000
# Seeded k-means restarts; the lowest-cost fit is kept.
DEFAULT_RESTARTS = 10
