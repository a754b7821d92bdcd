"""Word lists that the native operators compile into their query plans."""

# Common stop words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his how i if in is it its not of on or
    she that the their there they this to was we were what when which who will with you
    als auch auf aus bei das dem den der des die ein eine er es für im in ist mit nicht sich sie und
    von wie zu
    au avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    al como con de del el en es la las lo los no para por que se su un una y
    """.split())

# Units of length, mass, volume, time, currency, temperature and proportion, as written in questions.
UNITS = frozenset("""
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros yen
    ° degree degrees % percent
    """.split())
