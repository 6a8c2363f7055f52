"""End-to-end jobs: seed lists + captures -> articles, votes, gifts, affiliations,
hospitals, daily_info and daily_profile, plus reports built on them."""
