"""Run one corpus job from the command line: ``python -m tripstats.llm JOB INPUT_FOLDER``."""

from tripstats.__main__ import main
from tripstats.llm import jobs

JOBS = (
    jobs.quality_scores,
    jobs.url_verdicts,
    jobs.simhash_duplicates,
    jobs.embedding_duplicates,
    jobs.deduplicated_passages,
    jobs.document_digests,
    jobs.surrogate_texts,
    jobs.source_mix,
    jobs.balanced_shards,
    jobs.packed_pieces,
    jobs.token_round_trips,
    jobs.collapsed_texts,
    jobs.conversation_prefixes,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
