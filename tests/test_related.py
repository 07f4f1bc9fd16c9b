"""Related posts on made-up likes, most of them by a few extremely active accounts."""

import random

from inkwell.operators.related import MOST_ACTIVE, related_posts


def test_very_active_accounts_count_in_full(spark):
    rng = random.Random(2)
    likes = {(user, post) for user in range(3 * MOST_ACTIVE) for post in range(150) if rng.random() < (0.7, 0.3, 0.02)[user // MOST_ACTIVE]}
    rows = [*likes, *rng.sample(sorted(likes), 50), (None, 3), (4, 9999)]
    posts = [(k, k % 10 != 0 if k % 11 else None) for k in range(151)]
    found = related_posts(spark.createDataFrame(posts, "post_id long, is_published boolean"),
                          spark.createDataFrame(rows, "user_id long, post_id long"), count=4).collect()
    likers = {post: {u for u, p in likes if p == post} for post, published in posts if published}
    want = []
    for post, own in likers.items():
        near = sorted((-len(own & other) / len(own | other), k) for k, other in likers.items() if k != post and own & other)
        want += [(post, rank, k, len(own & likers[k]), round(-s, 9)) for rank, (s, k) in enumerate(near[:4], 1)]
    assert sorted((*r[:4], round(r.similarity, 9)) for r in found) == sorted(want)
