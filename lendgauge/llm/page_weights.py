"""Pretrained weights for HTML extraction, used as the starting point before any training on a crawl.

They were trained from scratch by `train_block_classifier` on a thousand synthetic pages with varied layouts and
labelled main content. The tests generate those pages and reproduce the fit.
"""

CONTAINER_WEIGHTS = {
    "log_near_text": 2.13,
    "log_paragraph_text": 0.36,
    "link_share": 0.35,
    "has_title": 4.33,
    "has_own_heading": 2.57,
    "is_article": 3.31,
    "is_main": 4.73,
    "is_text": 0.99,
    "content_name": 1.93,
    "log_like_siblings": -3.4,
    "continues_in_siblings": 1.46,
    "is_split_over_children": 2.64,
    "has_own_cue": -1.07,
    "furniture_tag": -7.35,
    "form": 1.06,
    "advert_name": -2.82,
    "comment_name": -8.71,
    "frame_name": 0.59,
    "vague_name": -0.08,
    "header": -6.05,
    "named_section": -4.75,
}
BLOCK_WEIGHTS = {
    "bias": -6.33,
    "log_length": -0.08,
    "link_share": -2.29,
    "has_copyright_sign": -4.53,
    "is_prose": 1.84,
    "is_heading": 0.49,
    "is_item": 3.43,
    "linked_item": -8.45,
    "in_container": 3.79,
    "near_container": 4.34,
    "is_repeated": -2.22,
    "is_headline": 7.33,
    "furniture_tag": -9.55,
    "form": -7.99,
    "advert_name": -7.34,
    "comment_name": -7.65,
    "frame_name": -5.51,
    "vague_name": -6.58,
    "header": -6.37,
    "named_section": 5.73,
}
