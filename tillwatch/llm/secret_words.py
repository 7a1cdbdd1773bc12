"""Word lists used to compute features for candidate secrets and their context."""

# Common code and documentation words. A value made up of these is an identifier or a placeholder.
DICTIONARY = """
    access account admin api application auth base build cache change class client code config
    connection content controller create data database default demo dummy enable environment error
    event example factory false file format get handler here home host image index insert item key
    list local login main manager message method model module name none null number object page
    pass password path private project property provider public read replace request required
    resource response sample secret server service session set source static store string system
    test text time token true type update user util value version view word write your
""".split()

# Variable names that usually hold credentials.
CREDENTIAL_WORDS = (
    "apikey auth bearer credential key pass passwd password pwd secret token".split()
)

# Variable names that usually hold high-entropy but public values.
IDENTIFIER_WORDS = """
    build checksum commit digest etag fingerprint hash id integrity md5 order public revision sha1
    sha256 trace uuid version
""".split()

# Words that mark a value, path or surrounding text as an example.
EXAMPLE_WORDS = (
    "demo docs dummy example fake fixture mock placeholder readme sample test".split()
)

# Path substrings that indicate live configuration files.
SETTINGS_WORDS = (
    "conf credentials deploy env properties secrets settings tfvars yaml".split()
)

# Prefixes that issuers publish so that scanners can recognise their tokens.
ISSUER_PREFIXES = """
    -----BEGIN AIza AKIA ASIA eyJ ghp_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-
""".split()
