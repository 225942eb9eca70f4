"""DataFrame transformations that process entire fleets at once.

States, kinds and resource names are matched exactly. Ties go to the lowest id. Log records are
deduplicated. Unmatched rows are retained with a null selection and a status giving the reason.
"""
