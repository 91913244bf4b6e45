"""The HTTP services send what the payment and decryption services expect."""

from __future__ import annotations

import hashlib
import json

import requests

from postmend.operators.decryption import http_decryption_service


class _Reply:
    def __init__(self, status, text):
        self.status_code = status
        self.text = text


def test_decryption_client_posts_the_value_as_data(monkeypatch):
    seen = []

    def fake_post(self, url, json=None, timeout=None, verify=None, **_):
        seen.append((url, self.auth, json, timeout))
        return _Reply(200, '{"decrypted":"a@example.com"}')

    monkeypatch.setattr(requests.Session, "post", fake_post)
    # Endpoint and credentials made up for the test; nothing is sent.
    service = http_decryption_service("https://decrypt.invalid/", "user", "secret", timeout=10.0)
    call = service.make_client()
    assert call("6162") == (200, '{"decrypted":"a@example.com"}')
    assert seen[0] == ("https://decrypt.invalid/", ("user", "secret"), {"data": "6162"}, 10.0)
