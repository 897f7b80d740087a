"""Keys with slashes are secrets, paths are not."""

import random
import string

from learnlens.llm import secret_scan


def test_keys_with_slashes_are_found():
    # Made-up keys for the test.
    key = "wQalrTUtnFZMI/K7NDEHG/bPxRgiCYq9Lm2VtKzX"
    text = f"aws_secret_access_key = {key}"
    assert secret_scan.redact(text, secret_scan.find_secrets(text)) == "aws_secret_access_key = [SECRET]"
    pick = random.Random(5)
    for _ in range(300):
        letters = pick.choices(string.ascii_letters + string.digits, k=40)
        letters[3], letters[12], letters[25] = "7//"
        assert not secret_scan.ALLOWED.match("".join(letters))


def test_paths_are_left():
    for path in ("usr/local/share/doc/python3/Readme", "/2024/01/15/how-to-bake-bread-2nd-part",
                 "src/main_module/v2/test_files/input_07"):
        assert not secret_scan.find_secrets(f"see {path} for more")


def test_texts_full_of_checksums_take_linear_time():
    # Made-up checksums and tokens for the test.
    import hashlib
    import time
    text = "\n".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(30_000))
    start = time.process_time()
    assert len(secret_scan.find_secrets(text)) == 30_000
    assert time.process_time() - start < 20
