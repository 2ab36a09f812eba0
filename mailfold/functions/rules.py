"""Word lists and patterns behind the mail classifiers.

These values define the published classifications, so they are kept as
plain data.  Every list is matched case-insensitively as a substring unless
its comment says otherwise (``sale`` matches ``wholesale``).  Callers may
pass their own lists to the operators; these are the defaults.
"""

# Marketing keywords scored by score_marketing (standard profile), one point each.
MARKETING_KEYWORDS = (
    "unsubscribe", "newsletter", "promotion", "discount", "offer", "sale", "deal",
    "limited time", "exclusive", "free shipping", "thank you for signing up", "welcome",
    "get started", "click here", "shop now", "learn more", "special offer", "save money",
    "don't miss", "act now", "expires",
)

# Sender-address patterns scored by score_marketing, two points each.
MARKETING_SENDER_PATTERNS = (
    "noreply", "newsletter", "marketing", "promo", "offers", "notifications",
    "hello@", "hi@", "team@", "support@",
)

# Terms that make the ingest gate reject a message (plus the owner's own terms).
GATE_BLOCK_TERMS = (
    "gmail.com", "yahoo.com", "outlook.com", "hotmail.com", "let's chat", "collaboration",
    "partnership", "quick question",
)

# The permissive gate drops "quick question" from the block list.
PERMISSIVE_BLOCK_TERMS = (
    "gmail.com", "yahoo.com", "outlook.com", "hotmail.com", "let's chat", "collaboration",
    "partnership",
)

# Terms of which the ingest gate needs one in sender, subject or text.
GATE_MARKETING_TERMS = (
    "welcome", "newsletter", "unsubscribe", "sale", "% off", "discount", "offer", "deal",
    "shop", "new arrival", "exclusive", "limited time", "free shipping", "coupon", "promo",
    "clearance", "collection", "no-reply@", "noreply@", "newsletter@", "info@", "hello@",
    "team@", "support@", "contact@", "marketing@", "privacy policy", "manage preferences",
)

# Outreach wording that disqualifies a message from the brand-mail gate.
OUTREACH_TERMS = (
    "gmail.com", "yahoo.com", "outlook.com", "hotmail.com", "let's chat", "collaboration",
    "partnership", "quick question", "looking forward", "can i interest you",
    "help you grow", "business plan", "proposal", "working with you", "pick your brain",
    "what's new", "following up", "project brief", "need help",
)

# Brand wording of which the brand-mail gate needs one in sender or subject.
BRAND_TERMS = (
    "welcome", "thank you for signing up", "confirm your subscription", "unsubscribe",
    "% off", "sale", "new arrivals", "exclusive offer", "free shipping", "limited time",
    "shop now", "your order", "newsletter", "updates from", "get 15%", "bogo", "preorder",
    "first order", "summer", "collection", "new products",
)

# Role sender addresses of which the brand-mail gate needs one.
ROLE_SENDERS = (
    "no-reply@", "noreply@", "newsletter@", "info@", "hello@", "team@", "support@",
    "contact@", "welcome@", "shop@",
)

# What the retail census adds to the three lists above: a rejecting term, brand wording and a role.
RETAIL_OUTREACH_TERMS = ("icloud.com",)
RETAIL_BRAND_TERMS = ("clearance", "discount", "deal", "coupon", "promotion", "promo", "save")
RETAIL_ROLE_SENDERS = ("marketing@",)

# Warm-up tools, looked for in the sender.
WARMUP_SENDER_TERMS = (
    "warmup", "warm-up", "emailwarmup", "mailwarm", "warmy", "lemwarm", "instantly.ai",
)

# Warm-up and test subjects.
WARMUP_SUBJECT_TERMS = (
    "test email", "warmup", "warm up", "connectivity test", "delivery test", "inbox test",
)

# Automated-sender words; a robot sender also contains "reply".
ROBOT_TERMS = ("auto", "automated", "system", "daemon", "mailer", "postmaster", "admin", "root")

# Outreach words counted by categorize_emails.
COLD_TERMS = (
    "reaching out", "quick question", "partnership", "collaboration", "opportunity",
    "connect", "interested in", "following up", "touching base", "hope this finds you well",
)

# Promotion wording worth three points in score_promotion.
PROMO_STRONG_TERMS = (
    "sale", "discount", "deal", "offer", "coupon", "limited time", "exclusive", "promotion",
    "promo", "save", "free shipping", "% off", "clearance", "newsletter", "weekly update",
    "monthly update", "new arrival", "product launch", "featured", "best seller", "trending",
    "collection", "shop now", "buy now", "order now", "add to cart",
)

# Promotion wording worth two points in score_promotion.
PROMO_WEAK_TERMS = ("browse", "catalog", "store")

# Brand-footer wording counted by score_promotion.
FOOTER_TERMS = (
    "unsubscribe", "email preferences", "manage subscription", "view in browser",
    "update preferences", "privacy policy", "customer service", "support team",
    "headquarters", "follow us", "social media", "facebook", "twitter", "instagram",
)

# Outreach pitches that stop a message from passing score_promotion.
PITCH_TERMS = (
    "let's chat", "what's your opinion", "would you like to join", "what do you think",
    "are you looking for", "can i interest you", "i noticed your", "quick question",
    "brief chat", "partnership opportunity", "business opportunity", "interested in growing",
    "help you grow", "collaboration",
)

# Subject classes of classify_subjects, tested in this order.
SUBJECT_WELCOME = ("welcome", "thank you for signing up")
SUBJECT_NEWSLETTER = ("newsletter",)
SUBJECT_CONFIRMATION = ("confirm", "verify")
SUBJECT_PROMOTIONAL = ("sale", "offer", "discount", "deal", "promo")

# Subject promotion flags of promo_signals.
PROMO_DISCOUNT_TERMS = ("discount", "sale", "off", "%")
PROMO_URGENCY_TERMS = ("limited", "hurry", "today", "now")

# Lower-cased URL terms that make a link a tracking link.
TRACKER_TERMS = (
    "klclick", "klaviyo", "ctrk", "click", "track", "utm_", "email", "sendgrid", "mailchimp",
    "constantcontact",
)

# Links holding any of these are not followable content links.
SKIP_LINK_TERMS = (
    "unsubscribe", "mailto:", "tel:", "#", "javascript:", "preferences", "remove", "opt-out",
    "privacy-policy", "terms", "facebook.com", "twitter.com", "instagram.com", "linkedin.com",
    "youtube.com",
)

# URL terms of a confirmation link.
CONFIRM_URL_TERMS = (
    "confirm", "verify", "activate", "subscribe", "opt-in", "optin", "double-opt",
    "validation", "welcome", "complete",
)

# Subject phrases that make every link of a message a confirmation link.
CONFIRM_SUBJECT_PHRASES = (
    "confirm your subscription", "verify your email", "activate your account",
    "complete your subscription", "please confirm", "click to confirm",
)

# URL terms of an engagement link.
BROWSE_TERMS = (
    "view", "read", "shop", "browse", "discover", "explore", "learn", "get", "find", "see",
    "check", "click",
)

# Words that mark the link a person clicks to confirm.
CONFIRM_LINK_WORDS = ("confirm", "verify", "activate", "complete")

# Email platforms recognised on store pages.
PLATFORM_NAMES = ("klaviyo", "mailchimp", "privy", "shopify", "omnisend", "yotpo")

# Signup wording on store pages.
SIGNUP_WORDS = ("newsletter", "subscribe", "signup", "sign up", "join")

# Success wording on store pages.
SUCCESS_WORDS = (
    "thank you", "thanks", "subscribed", "signed up", "welcome", "confirm", "check your email",
    "success",
)

# Sender local parts too generic to name a brand (whole match).
GENERIC_LOCAL_PARTS = ("no-reply", "noreply", "info", "hello", "hi", "team", "support")

# Leading labels and trailing suffixes dropped before naming a brand from its domain.
BRAND_PREFIX_LABELS = ("www", "mail", "email", "newsletter")
BRAND_SUFFIXES = ("com", "org", "net", "io", "co.uk", "gov")

# Leading labels dropped by derive_brand_names after taking the first label.
DISPLAY_BRAND_PREFIXES = ("mail", "email", "newsletter", "noreply", "no-reply")

# Legal suffixes dropped when normalising brand names.
LEGAL_SUFFIXES = ("inc", "llc", "ltd", "corp", "company", "co", "co.")

# Preferred mailbox folders, in reading order, and folders never read.
FOLDER_FIRST = ("inbox", "spam", "junk", "bulk mail", "promotions", "bulk", "junk e-mail")
FOLDER_SKIP = ("drafts", "sent", "trash", "deleted", "outbox", "archive")

# Failure reasons worth retrying.
RETRYABLE_REASONS = ("navigation_timeout", "form_submission_failed", "navigation_error")

# Store ids that are never real stores.
TEST_STORE_TERMS = ("test", "example", "localhost")

# Case-sensitive subject patterns.
END_CODE = r"[A-Z0-9]{7,8}$"            # subject ends in a one-time code
MID_CODE = r"[0-9][A-Z]{3}[0-9]{3}"     # subject holds a voucher-like code
CODE_RUN = r"[A-Z0-9]{5,}"              # long capital/digit runs
PIPE_CODES = r"\|\s*[A-Z0-9]{3,}\s+[A-Z0-9]{3,}"
PIPE_CODES7 = r"\|\s*[A-Z0-9]{7}\s+[A-Z0-9]{7}"

# Patterns on lower-cased text.
GREETING = r"h(?<=\bh)(i|ello)\s+\w+\b"  # \b(hi|hello)..., but tried at an h only: \b at every character is slow
PERCENT_OFF = r"\d+%\s*off"
DOLLAR_AMOUNT = r"\$\d+"
CALL_TO_ACTION = r"(shop|buy|order)\s+(now|today)"
HTML_TAG = r"<[^>]+>"

# The looser marketing profiles: further terms, terms of urgency that one of them leaves out, and
# phrases that settle its verdict.
LOOSE_KEYWORDS = ("new arrival", "collection", "trending")
PRESSURE_KEYWORDS = ("don't miss", "act now", "expires")
SUBSCRIPTION_PHRASES = ("confirm your subscription", "welcome to", "thank you for signing up", "newsletter", "email marketing",
                        "promotional emails", "marketing emails")
MEETING_PHRASES = ("need to meet for an important discussion", "quick question", "following up", "touching base", "brief call",
                   "coffee chat")
