"""Word lists for detecting personal names and generating surrogates."""

# Common given names by script and gender. A surrogate comes from the same list as the original.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        alice amanda anna barbara camille carmen claire elena elizabeth emily emma fatima hannah
        ingrid isabel jane jennifer jessica julia karen laura linda lucia margaret maria marie
        mary monika olivia patricia petra priya sabine sarah sofia sophie susan ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        ahmed andrew antonio carlos charles daniel david diego françois george hans henry jacques
        james javier john jorge josé joseph juan jürgen klaus luis matthew michael miguel mohammed
        paul peter pierre rahul richard robert stefan steven thomas william wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана юлия".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей дмитрий иван михаил николай сергей".split(),
    (
        "greek",
        "female",
    ): "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}

# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = set(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)

# Capitalised words after an article are treated as non-person entities.
ARTICLES = set("an das der die ein eine el la las le les los the un una une".split())

# Stopwords that are capitalised at the start of a sentence or in a heading, but are not names.
COMMON_WORDS = set("""
    about after also although and are as ask at because before both but by call can contact could
    dear did does email for from had has have he hello her here hi his how however if in into is it
    its later meanwhile meet my new no not now of on or our please regards see she since so tell
    thank thanks that their then there these they this those to today tomorrow until was we were
    what when where which while who why with would yes yesterday you your
    monday tuesday wednesday thursday friday saturday sunday
    aber als am auch auf bei dann für hallo im liebe lieber mit nach und wenn zum zur
    avec bonjour cher chère dans en et mais par pour selon sur con hola para pero por según
    """.split())

# Trailing words that mark the name of a document, organisation or place.
NON_PERSON_WORDS = set("""
    act agency agreement airport association avenue bank center centre city college committee
    company corp corporation council county department foundation group guide hospital hotel inc
    institute island kingdom library licence license ltd museum policy project republic river road
    school service services society software states station street system systems university
    """.split())

# Gender-specific suffixes of Slavic, Greek and Nordic surnames.
GENDERED_ENDINGS = """
    dóttir ová ska ski son
    ев ева ин ина ов ова ская ский
    άκη άκης ας ης ίδης ίδου ος ου
""".split()

# Character classes for substitution: digits, then each script's vowels and consonants.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρτφχψ",
)
