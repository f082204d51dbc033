"""Operations of a training-data pipeline: de-duplication, extraction, filtering, tokenizing, packing."""
