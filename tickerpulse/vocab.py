"""Fixed vocabularies of the scoring rules. Callers may pass their own.

These word lists are part of what the scores mean: an article's sector,
risk words and ticker are defined by them, so they are stated here in full.
"""

from __future__ import annotations

# Risk words: finding one in the text raises keyword risk (alphabetical).
RISK_WORDS = (
    "bankruptcy", "breach", "collapse", "concern", "crash", "crisis", "debt", "decline",
    "default", "deficit", "downgrade", "drop", "fear", "fine", "fraud", "hack", "inflation",
    "investigation", "lawsuit", "layoffs", "loss", "penalty", "plunge", "recall", "recession",
    "risk", "sanction", "scandal", "selloff", "tariff", "uncertainty", "volatility", "warning",
)

# Sector keywords, sectors in tie-break order (earlier wins a tie).
SECTOR_KEYWORDS = (
    ("tech", ("ai", "chip", "cloud", "cybersecurity", "data", "hardware", "semiconductor", "software")),
    ("finance", ("bank", "bond", "credit", "fed", "hedge", "interest rate", "lending", "mortgage")),
    ("energy", ("barrel", "crude", "gas", "oil", "opec", "pipeline", "renewable", "solar")),
    ("health", ("approval", "biotech", "clinical", "drug", "fda", "pharma", "trial", "vaccine")),
    ("macro", ("cpi", "federal reserve", "gdp", "inflation", "ppi", "treasury", "unemployment")),
)

GENERAL_SECTOR = "general"

# All sectors an article can get, in the order of the one-hot feature columns.
SECTORS = tuple(name for name, _ in SECTOR_KEYWORDS) + (GENERAL_SECTOR,)

# Sector risk boost added to the risk score (as boost / 0.15 with weight 0.2).
SECTOR_BOOST = {"macro": 0.15, "finance": 0.1, "energy": 0.1, "tech": 0.05, "health": 0.05,
                "general": 0.0}
