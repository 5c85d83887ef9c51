"""Column names of the flattened tables, the feature table and the model."""

PROFILE_FEATURES = ("followers_friends_ratio", "is_verified", "has_profile_url")
ENGAGEMENT_FEATURES = (
    "hashtags",
    "mentions",
    "favs",
    "rts",
    "media_ll",
    "url_ll",
    "reply_ll",
)
LINGUISTIC_FEATURES = (
    "tokens_count",
    "word_length",
    "sent_length",
    "vocab_size",
    "tweet_length",
    "named_entities",
    "question_marks",
    "exclamation_marks",
    "numbers",
    "adjectives",
    "emoticons",
    "special_characters",
)
POST_FEATURES = ENGAGEMENT_FEATURES + LINGUISTIC_FEATURES
FEATURES = PROFILE_FEATURES + POST_FEATURES
FEATURE_GROUPS = {
    "profile": PROFILE_FEATURES,
    "engagement": ENGAGEMENT_FEATURES,
    "linguistic": LINGUISTIC_FEATURES,
}

POST_COLUMNS = (
    "post_id",
    "user_id",
    "text",
    "hashtags_count",
    "mentions_count",
    "fav_count",
    "rt_count",
    "has_media",
    "has_url",
    "is_reply",
    "is_repost",
    "is_malformed",
)
PROFILE_COLUMNS = (
    "user_id",
    "description",
    *PROFILE_FEATURES,
    "protected",
    "is_malformed",
)
AUTHOR_COLUMNS = ("user_id", "description", *FEATURES)
