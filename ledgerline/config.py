"""Constants and defaults shared by the migration, sync, reconciliation and repair jobs.

Everything a job would otherwise hard-code lives here, so that a run can be
pointed at another market (key prefix, dialling code, zone) or another
reference day without touching operator code.
"""

from __future__ import annotations



# Tenants (app ids) that reconciliation and the disbursed-loan audit leave out.
EXCLUDED_TENANTS = (567, 568, 569, 571, 572, 573)

# created_time written for loans whose real creation time was never loaded (epoch ms).
PLACEHOLDER_CREATED_MS = 1785340800000

# Business-key prefix and the national dialling code used by the token vault.
KEY_PREFIX = "ng"
DIAL_CODE = "234"

# Middle segments of a loan number this long or longer are market numbers, not core sns.
LONG_NUMBER_MIN = 15

# Expected product, repay and rollover calculator versions of a target application.
CALCULATOR_VERSIONS = (48, 50, 49)

# Fixed scheme id written into applications and user product lines.
SCHEME_ID = "PROD-002-D7"

# Constant application columns of the batch profile.
APPLICATION_BID = "ng01"
APPLICATION_APP_VERSION = "1.0.0"
APPLICATION_SCHEME_PARAM = "{}"

# An application's lock expires this many days after its apply date.
LOCK_DAYS = 7

# Market paidTime is multiplied by 100 for loans and by 1000 for applications.
LOAN_PAID_TIME_FACTOR = 100

# Epoch numbers below this are seconds; at or above it they are milliseconds.
MS_THRESHOLD = 10**12
# The streaming loan job reads epoch values above this as milliseconds.
STREAM_MS_THRESHOLD = 10**10

# Zone of the streaming jobs' epoch-to-date conversion; batch jobs use UTC.
STREAM_TIME_ZONE = "Africa/Lagos"
BATCH_TIME_ZONE = "UTC"

# Market application status code -> target application status code.
APPLICATION_STATUS_MAP = {
    0: 1, 1: 1, 2: 1, 4: 1,
    5: 3,
    3: 5, 6: 5,
    8: 7,
    7: 11,
    9: 13, 10: 13,
    12: 15,
    11: 20, 13: 20, 14: 20, 16: 20,
    15: 23,
    17: 27, 18: 27, 19: 27,
}

# Upper-cased ad channel -> utm_source of the target user.
CHANNEL_SOURCES = {"ORGANIC": "organic", "FB": "facebook", "TT": "tiktok", "GG": "google"}

# Target widths, in characters, of user_data text columns.
PROFILE_TEXT_WIDTHS = {
    "bvn": 64,
    "firstName": 64,
    "middleName": 64,
    "lastName": 64,
    "email": 128,
    "birthday": 32,
    "addressState": 64,
    "addressDistrict": 64,
    "address": 255,
    "profession": 64,
    "bankCode": 64,
    "bankAccount": 64,
}

# Token vault types.
VT_MOBILE = "mobile"
VT_EMERGENCY_CONTACT = "emergency_contact"
VT_GAID = "gaid_idfa"
VT_BANK = "bank_account"
VT_ID_NUMBER = "id_number"
VT_ID2 = "id2"
VT_EMAIL = "email"

# Surrogate id layout: milliseconds since this epoch, then node and sequence bits.
SURROGATE_EPOCH_MS = 1577836800000
SURROGATE_NODE_BITS = 10
SURROGATE_SEQUENCE_BITS = 12

# Builder profiles: the batch migration, the reconcile expectation and the stream sync.
BATCH = "batch"
RECONCILE = "reconcile"
STREAM = "stream"
