"""Default English degree modifiers and negators, used when no modifier word table is provided."""

# Words that increase the intensity of a following sentiment word.
BOOSTERS = """
    absolutely amazingly awfully completely considerably decidedly deeply effing enormously
    entirely especially exceptionally extremely fabulously flippin flipping frickin fricking
    friggin frigging fucking fully greatly hella highly hugely incredibly intensely majorly more
    most particularly purely quite really remarkably so substantially thoroughly totally
    tremendously uber unbelievably unusually utterly very
""".split()

# Words that reduce the intensity of a following sentiment word.
DAMPENERS = """
    almost barely hardly kind-of kinda kindof less little marginally occasionally partly scarcely
    slightly somewhat sort-of sorta sortof
""".split()

# Words that negate a following sentiment word. Any word containing "n't" is also a negator.
NEGATORS = """
    aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt mightnt
    mustnt neednt neither never none nope nor not nothing nowhere oughtnt rarely seldom shant
    shouldnt uh-uh uhuh wasnt werent without wont wouldnt
""".split()

MODIFIER_KINDS = (
    dict.fromkeys(BOOSTERS, "booster")
    | dict.fromkeys(DAMPENERS, "dampener")
    | dict.fromkeys(NEGATORS, "negator")
)
