"""Near-duplicate removal using an exact Jaccard similarity self-join on word shingles.

``shingles`` sorts each document's shingles by ascending frequency, ``prefix_join`` finds candidate
documents whose rarest shingles overlap, ``filters`` verifies the candidates, and ``groups`` builds
the final result.
"""

from dimlake.llm.jaccard.groups import drop_near_duplicates, similar_documents

__all__ = ["drop_near_duplicates", "similar_documents"]
