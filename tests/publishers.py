"""Publisher clients used by the tests; each records what happened to it in a folder."""

import hashlib
import json
import os
import threading
import time
import uuid
from concurrent.futures import Future

from relayline.sinks.publisher import FilePublisher


class RecordingPublisher(FilePublisher):
    """Publishes to a folder like FilePublisher, rejects one chosen payload, and
    records how many sends were outstanding and that it was closed."""

    def __init__(self, folder, reject_md5=None, confirm_delay_s=0.0, fail_on_confirm=False):
        super().__init__(os.path.join(folder, "topic"))
        self.log = os.path.join(folder, "clients")
        os.makedirs(self.log, exist_ok=True)
        self.name = uuid.uuid4().hex
        self.reject_md5 = reject_md5
        self.delay = confirm_delay_s
        self.fail_on_confirm = fail_on_confirm
        self.outstanding = 0
        self.most_outstanding = 0
        self.calls = 0
        self.lock = threading.Lock()

    def publish(self, topic, data, **notes):
        self.calls += 1
        bad = self.reject_md5 is not None and hashlib.md5(bytes(data)).hexdigest() == self.reject_md5
        if bad and not self.fail_on_confirm:
            raise RuntimeError("rejected by the test publisher")
        with self.lock:
            self.outstanding += 1
            self.most_outstanding = max(self.most_outstanding, self.outstanding)
        fut = Future()

        def confirm():
            time.sleep(self.delay)
            with self.lock:
                self.outstanding -= 1
            if bad:
                fut.set_exception(RuntimeError("confirmation failed in the test publisher"))
            else:
                fut.set_result(super(RecordingPublisher, self).publish(topic, data, **notes).result())

        if self.delay:
            threading.Thread(target=confirm, daemon=True).start()
        else:
            confirm()
        return fut

    def close(self):
        with open(os.path.join(self.log, self.name + ".json"), "w") as fh:
            json.dump({"calls": self.calls, "most_outstanding": self.most_outstanding, "closed": True}, fh)
        super().close()


class RecordingFactory:
    def __init__(self, folder, **options):
        self.folder = folder
        self.options = options

    def __call__(self):
        return RecordingPublisher(self.folder, **self.options)


def client_logs(folder):
    d = os.path.join(folder, "clients")
    if not os.path.isdir(d):
        return []
    out = []
    for name in os.listdir(d):
        with open(os.path.join(d, name)) as fh:
            out.append(json.load(fh))
    return out
