"""Default keyword lists. Every rule that uses one accepts an override as an argument."""

# Keywords that mark a post as being about babies or baby products.
TOPIC_KEYWORDS = (
    "baby",
    "newborn",
    "infant",
    "stroller",
    "pram",
    "crib",
    "cot",
    "diaper",
    "nappy",
    "bottle",
    "pacifier",
    "onesie",
    "swaddle",
    "carrier",
    "sling",
    "car seat",
    "high chair",
)

# Categories matched on whole words, in priority order.
WORD_CATEGORIES = {
    "stroller": ("stroller", "pram", "pushchair"),
    "crib": ("crib", "cot", "bassinet"),
    "baby bottle": ("bottle", "feeding bottle"),
    "pacifier": ("pacifier", "soother", "dummy"),
    "diaper": ("diaper", "nappy"),
    "onesie": ("onesie", "bodysuit"),
    "carrier": ("carrier", "wrap", "sling"),
    "car seat": ("car seat", "infant seat"),
    "high chair": ("high chair",),
}

# Categories matched on substrings for the trend report, in priority order.
SUBSTRING_CATEGORIES = {
    "stroller": ("stroller", "pram", "buggy"),
    "baby bottle": ("bottle",),
    "onesie": ("onesie", "bodysuit", "romper"),
    "crib": ("crib", "cot", "bassinet"),
    "diaper": ("diaper", "nappy", "pampers"),
    "carrier": ("carrier", "wrap", "sling"),
    "car seat": ("car seat", "infant seat"),
    "pacifier": ("pacifier", "dummy", "soother"),
    "toy": ("toy", "rattle", "teether"),
}

# Product attributes. Colours and materials are matched as whole tokens, sizes as substrings.
COLOURS = (
    "white",
    "black",
    "blue",
    "pink",
    "green",
    "gray",
    "grey",
    "beige",
    "brown",
    "yellow",
    "purple",
    "red",
    "navy",
)
MATERIALS = (
    "cotton",
    "organic",
    "bamboo",
    "wool",
    "linen",
    "silicone",
    "glass",
    "stainless",
    "wood",
)
SIZES = (
    "newborn",
    "0-3m",
    "3-6m",
    "6-9m",
    "9-12m",
    "12m",
    "12-18m",
    "18m",
    "2t",
    "3t",
    "one size",
    "small",
    "medium",
    "large",
)

# Fallback category or brand when no rule matches.
UNKNOWN = "unknown"

# Maps column names to the labels commonly used on company registry pages.
COMPANY_LABELS = {
    "company_name": "Tên doanh nghiệp",
    "address": "Địa chỉ",
    "company_status": "Trạng thái",
    "issued_on": "Ngày cấp",
    "representative": "Người đại diện",
    "phone": "Điện thoại",
    "main_trade": "Ngành chính",
    "legal_form": "Loại hình",
    "capital": "Vốn (tr. đồng)",
}
