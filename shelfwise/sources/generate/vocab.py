"""Word lists for generated text.

These are the project's own short vocabularies; the combinations drawn from
them are invented and describe no real person or business.
"""

# Category names (index = category id - 1) and eight class names per category.
CATEGORIES = ["Apparel", "Toys", "Garden", "Books", "Electronics", "Home", "Sports",
              "Music", "Jewelry", "Grocery"]
CLASSES = {
    "Apparel": ["shirts", "trousers", "dresses", "coats", "socks", "hats", "scarves", "gloves"],
    "Toys": ["puzzles", "dolls", "blocks", "games", "plush", "vehicles", "crafts", "outdoor"],
    "Garden": ["tools", "seeds", "planters", "hoses", "lighting", "furniture", "soil", "decor"],
    "Books": ["fiction", "history", "science", "travel", "cooking", "poetry", "comics",
              "reference"],
    "Electronics": ["audio", "cameras", "phones", "computers", "televisions", "cables",
                    "gaming", "wearables"],
    "Home": ["kitchen", "bedding", "bath", "lamps", "rugs", "storage", "curtains", "clocks"],
    "Sports": ["running", "cycling", "fitness", "camping", "golf", "tennis", "swimming",
               "fishing"],
    "Music": ["rock", "jazz", "classical", "folk", "pop", "blues", "country", "soundtracks"],
    "Jewelry": ["rings", "necklaces", "bracelets", "earrings", "watches", "brooches",
                "pendants", "charms"],
    "Grocery": ["snacks", "beverages", "pantry", "frozen", "dairy", "bakery", "produce",
                "spices"],
}
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vash", "ol", "pre", "zin", "bar"]
SIZES = ["small", "medium", "large", "extra large", "petite", "N/A"]
COLORS = ["red", "blue", "green", "black", "white", "yellow", "purple", "orange", "brown",
          "gray", "pink", "navy", "olive", "teal", "beige", "maroon"]
UNITS = ["Each", "Dozen", "Pair", "Box", "Case", "Pound", "Ounce", "Bundle", "Gross", "Unit"]
CONTAINERS = ["Unknown", "Box", "Bag", "Crate"]
WORDS = ["quiet", "bright", "sturdy", "classic", "modern", "simple", "durable", "light",
         "compact", "handy", "soft", "warm", "fresh", "bold", "smooth", "clever", "daily",
         "useful", "gentle", "rapid", "crafted", "with", "for", "and", "the", "every", "home",
         "season", "style", "comfort", "design", "value", "quality", "finish", "pattern"]
FIRST_NAMES = ["Avery", "Blake", "Casey", "Dana", "Elliot", "Frankie", "Gray", "Harper",
               "Indigo", "Jordan", "Kendall", "Logan", "Morgan", "Noel", "Oakley", "Parker",
               "Quinn", "Reese", "Sage", "Taylor", "Umber", "Vale", "Wren", "Yael", "Zoë",
               "Renée", "José", "Ana", "Léa", "Mateo"]
LAST_NAMES = ["Ashford", "Brookes", "Calder", "Dunmore", "Ellery", "Fairbank", "Garrow",
              "Hollis", "Irving", "Jessop", "Kettering", "Lindqvist", "Marlow", "Northcott",
              "Ormsby", "Penrose", "Quarry", "Rowntree", "Sallow", "Thornbury", "Underhill",
              "Vance", "Whitlock", "Yardley", "Zeller", "Muñoz", "Brontë", "Østergaard"]
SALUTATIONS = ["Mr.", "Mrs.", "Ms.", "Dr.", "Miss", "Sir"]
COUNTRIES = ["United States", "Canada", "Mexico", "Germany", "France", "Japan", "Brazil",
             "India", "Kenya", "Australia", "Norway", "Chile"]
EMAIL_DOMAINS = ["example.com", "example.net", "example.org", "mail.example"]
STREET_NAMES = ["Oak", "Maple", "Cedar", "Pine", "Elm", "Lake", "Hill", "Park", "Main", "Ridge",
                "Sunset", "River", "Walnut", "Spring", "Church", "Forest", "Meadow", "Willow",
                "Highland", "Valley", "Mill", "Center", "Jackson", "Lincoln"]
STREET_TYPES = ["Street", "Avenue", "Boulevard", "Road", "Lane", "Drive", "Court", "Way",
                "Parkway", "Circle"]
LOCATION_TYPES = ["apartment", "condo", "single family"]

# One consistent US place per entry: city, county, two-letter state, the first
# three zip digits and the state's offset from GMT in hours.
PLACES = [
    ("Boston", "Suffolk County", "MA", "021", -5),
    ("Hartford", "Hartford County", "CT", "061", -5),
    ("Portland", "Cumberland County", "ME", "041", -5),
    ("Newark", "Essex County", "NJ", "071", -5),
    ("Albany", "Albany County", "NY", "122", -5),
    ("Pittsburgh", "Allegheny County", "PA", "152", -5),
    ("Richmond", "Henrico County", "VA", "232", -5),
    ("Atlanta", "Fulton County", "GA", "303", -5),
    ("Miami", "Miami-Dade County", "FL", "331", -5),
    ("Columbus", "Franklin County", "OH", "432", -5),
    ("Detroit", "Wayne County", "MI", "482", -5),
    ("Chicago", "Cook County", "IL", "606", -6),
    ("Springfield", "Sangamon County", "IL", "627", -6),
    ("Madison", "Dane County", "WI", "537", -6),
    ("Minneapolis", "Hennepin County", "MN", "554", -6),
    ("Des Moines", "Polk County", "IA", "503", -6),
    ("Austin", "Travis County", "TX", "787", -6),
    ("Dallas", "Dallas County", "TX", "752", -6),
    ("Nashville", "Davidson County", "TN", "372", -6),
    ("Omaha", "Douglas County", "NE", "681", -6),
    ("Denver", "Denver County", "CO", "802", -7),
    ("Salt Lake City", "Salt Lake County", "UT", "841", -7),
    ("Boise", "Ada County", "ID", "837", -7),
    ("Albuquerque", "Bernalillo County", "NM", "871", -7),
    ("Seattle", "King County", "WA", "981", -8),
    ("Portland", "Multnomah County", "OR", "972", -8),
    ("Sacramento", "Sacramento County", "CA", "958", -8),
    ("Fresno", "Fresno County", "CA", "937", -8),
    ("Reno", "Washoe County", "NV", "895", -8),
    ("Anchorage", "Anchorage Borough", "AK", "995", -9),
    ("Honolulu", "Honolulu County", "HI", "968", -10),
]
COMPANIES = ["Northwind", "Bluebird", "Cobalt", "Driftwood", "Evergreen", "Foxglove"]
STORE_HOURS = ["8AM-4PM", "8AM-8PM", "8AM-12AM"]
CC_CLASSES = ["small", "medium", "large"]
CC_HOURS = ["8AM-4PM", "8AM-12AM", "8AM-8AM"]
WEB_PAGE_TYPES = ["welcome", "order", "feedback", "general", "ad", "protected", "dynamic"]
CATALOG_TYPES = ["bi-annual", "quarterly", "monthly"]
SHIP_TYPES = ["EXPRESS", "NEXT DAY", "OVERNIGHT", "TWO DAY", "REGULAR", "LIBRARY"]
SHIP_CODES = ["AIR", "SURFACE", "SEA", "BIKE", "HAND CARRY", "MESSENGER"]
CARRIERS = ["Arrowline", "Bayfreight", "Coastal", "Dashway", "Eastpost", "Fleetwing",
            "Gatewise", "Harborlink", "Ironhaul", "Jetstream", "Keystone", "Lanemark",
            "Milepost", "Northstar", "Overland", "Pathfinder", "Quickrail", "Roadrunner",
            "Skyport", "Trailhead"]
REASONS = ["Package was damaged", "Wrong size", "Arrived too late", "Did not like the color",
           "Found a better price", "Not as described", "Gift was a duplicate",
           "Stopped working", "Ordered by mistake", "Missing parts", "Poor quality",
           "Changed my mind", "Incompatible with my device", "Too heavy", "Too small",
           "Too large", "Wrong item shipped", "Better model released", "Allergic reaction",
           "Other"]
BUY_POTENTIAL = ["0-500", "501-1000", "1001-5000", "5001-10000", ">10000", "Unknown"]
GENDERS = ["M", "F"]
MARITAL = ["M", "S", "D", "W", "U"]
EDUCATION = ["Primary", "Secondary", "College", "2 yr Degree", "4 yr Degree",
             "Advanced Degree", "Unknown"]
CREDIT = ["Good", "High Risk", "Low Risk", "Unknown"]
PROMO_PURPOSES = ["Unknown", "seasonal", "clearance", "launch", "loyalty"]
