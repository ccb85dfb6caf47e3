"""Scoring constants: weights, thresholds, reason codes, aliases and patterns.

The values below define the scoring semantics; they are plain data so that a
reader can audit them in one place.
"""

from __future__ import annotations

# Final-score bands.
HIGH_THRESHOLD = 0.65
REVIEW_THRESHOLD = 0.45

# Component weights of the final score.
CONTENT_WEIGHT = 0.35
AUTHOR_WEIGHT = 0.30
COORDINATION_WEIGHT = 0.35

# Content-risk signal weights (they add to 1.20 on purpose: rule floors and the
# final clip keep the score in [0, 1]).
CONTENT_SIGNAL_WEIGHTS = {
    "short": 0.20,
    "long": 0.10,
    "repetition": 0.20,
    "link": 0.17,
    "caps": 0.10,
    "punct": 0.08,
    "sentiment": 0.10,
    "cta": 0.05,
    "scam": 0.20,
}

# Author risk.
AUTHOR_BURST_SECONDS = 300
AUTHOR_SUB_WEIGHTS = {"volume": 0.35, "burst": 0.25, "repeat": 0.25, "low_diversity": 0.15}
AUTHOR_FEW_POSTS = 3
AUTHOR_FEW_POSTS_FACTOR = 0.6

# Coordination gate and weights.
CLUSTER_MIN_SIZE = 4
CLUSTER_MIN_AUTHORS = 3
CLUSTER_MIN_TERMS = 2
CLUSTER_MAX_HOURS = 72.0
COORD_WEIGHTS = {"size": 0.40, "author_spread": 0.35, "platform_spread": 0.15, "compactness": 0.10}
CONFIDENCE_WEIGHTS = {"author_spread": 0.35, "compactness": 0.25, "size": 0.20, "richness": 0.10, "similarity": 0.10}

# Reason codes produced from text features, in output order.
LOW_CONTENT_RISK = "LOW_CONTENT_RISK"
LOW_OVERALL_RISK = "LOW_OVERALL_RISK"
REPEATED_CHARACTER_RUN = "REPEATED_CHARACTER_RUN"
MAX_REASONS = 8

# Inference-only codes.
NLP_SUPPORT_CODE = "NLP_TEXT_MODEL_SUPPORT"
AUTHOR_NOT_SEEN = "AUTHOR_NOT_SEEN_IN_CONTEXT"
NARRATIVE_NOT_SEEN = "NARRATIVE_NOT_SEEN_IN_CONTEXT"
TEXT_ONLY_CODE = "TEXT_ONLY_METADATA_UNAVAILABLE"
MODEL_VERSION = "lurelens-rules-ngram-0.1"

# Hashed n-gram text model.
NLP_HASH_DIM = 131072
NLP_MAX_DOCS_PER_CLASS = 40000
NLP_MIN_DOCS_PER_CLASS = 50
NLP_SEED = 42
NLP_ALPHA = 0.5
NLP_WEIGHT_LIMIT = 5.0
NLP_MAX_WORD_TOKENS = 120
NLP_CHAR_SOURCE_LIMIT = 600
NLP_LEGACY_SCALE = 2.2

# Report rules.
PLATFORM_MIN_POSTS = 50
LANGUAGE_MIN_POSTS = 100
SUPPORT_FLOOR_SHARE = 0.0005
BURST_MIN_SCORE = 2.0
BURST_MIN_POSTS = 100
CONFIDENT_CLUSTER_RISK = 0.65
CONFIDENT_CLUSTER_CONFIDENCE = 0.80

# Links: a scheme, "www." or a domain with a known ending.
LINK_PATTERN = (r"https?://|www\.|[A-Za-z0-9.-]+\.(?:com|net|org|io|ai|co|edu|gov|me|ly|ee|xyz|site|online|top|link|app|dev|finance|biz|info|shop|live|click|"
                r"ru|uk|tr|de|fr|es|it|br|in|jp|cn|kr|au|ca)")

# Letters that case folding leaves alone but matching treats as their ASCII base
# (Turkish dotless i and the Turkish letters with cedilla, breve and diaeresis).
TURKISH_ASCII = {"ı": "i", "ğ": "g", "ü": "u", "ş": "s", "ö": "o", "ç": "c"}

# Column aliases used to find roles in uploaded tables, in priority order.
COLUMN_ALIASES = {
    "text": ("original_text", "originaltext", "text", "content", "message", "body", "post", "tweet", "caption", "comment"),
    "id": ("test_id", "id", "row_id", "case_id", "sample_id"),
    "language": ("language", "lang", "dil"),
    "url": ("url", "link", "domain", "platform", "platform_domain"),
    "author": ("author_hash", "author", "user", "user_id", "account", "account_id"),
    "date": ("date", "created_at", "timestamp", "time", "datetime"),
    "keywords": ("english_keywords", "keywords", "english_keyword", "keyword"),
}
ROLE_ORDER = ("text", "id", "language", "url", "author", "date", "keywords")
HEADER_AS_DATA_MIN_CHARS = 24
HEADER_AS_DATA_MIN_WORDS = 4

# Preview lengths.
PREVIEW_DEFAULT = 360
PREVIEW_EXPORT = 350
PREVIEW_TOP = 220
