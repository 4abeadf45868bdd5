from hitparade.operators.versions import song_versions


def test_versions_share_a_song(spark):
    rows = [("u1", "Blue Ghost", "Ada"), ("u2", "BLUE  GHOST (Slowed)", "Ada, Bo"), ("u3", "Blue Ghost - Radio Edit", "Ada"),
            ("u4", "Blue Ghost (Live) (feat. Cy)", "Ada"), ("u5", "Blue Ghost", "Bo"), ("u6", "Alive (Part Two)", "Ada"),
            ("u7", "(Live)", "Ada"), ("u8", None, "Ada"), ("u9", "Blue Ghost", None), (None, "Blue Ghost", "Ada")]
    got = {r.track_url: (r.song_id, r.recordings, r.is_version)
           for r in song_versions(spark.createDataFrame(rows, "track_url string, title string, artist string")).collect()}
    assert got == {"u1": ("u1", 4, False), "u2": ("u1", 4, True), "u3": ("u1", 4, True), "u4": ("u1", 4, True),
                   "u5": ("u5", 1, False), "u6": ("u6", 1, False), "u7": ("u7", 1, False), "u8": ("u8", 1, False),
                   "u9": ("u9", 1, False)}
